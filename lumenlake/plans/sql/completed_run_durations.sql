-- Per job: runs with both START and COMPLETE under one id, and their mean and longest duration.
WITH runs AS (
  SELECT namespace, job, run_id,
         min(event_time) FILTER (WHERE state = 'START') AS s,
         max(event_time) FILTER (WHERE state = 'COMPLETE') AS c
  FROM run_events GROUP BY namespace, job, run_id)
SELECT namespace, job, count(*) AS runs,
       avg(epoch_us(c) - epoch_us(s)) / 1e6 AS avg_seconds,
       max(epoch_us(c) - epoch_us(s)) / 1e6 AS max_seconds
FROM runs WHERE s IS NOT NULL AND c IS NOT NULL
GROUP BY namespace, job
