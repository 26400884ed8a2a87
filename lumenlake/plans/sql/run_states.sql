-- One row per job run: state of the latest event (terminal over RUNNING over START on ties).
WITH ranked AS (
  SELECT *, CASE WHEN state IN ('COMPLETE', 'FAIL', 'ABORT') THEN 2 WHEN state = 'RUNNING' THEN 1 ELSE 0 END AS r
  FROM run_events),
latest AS (
  SELECT namespace, job, run_id, state,
         row_number() OVER (PARTITION BY namespace, job, run_id ORDER BY event_time DESC, r DESC, state DESC) AS rn,
         min(event_time) OVER (PARTITION BY namespace, job, run_id) AS first_event,
         max(event_time) OVER (PARTITION BY namespace, job, run_id) AS last_event
  FROM ranked)
SELECT namespace, job, run_id, state,
       CASE WHEN state = 'COMPLETE' THEN 'completed' WHEN state IN ('FAIL', 'ABORT') THEN 'failed' ELSE 'running' END AS status,
       first_event, last_event
FROM latest WHERE rn = 1
