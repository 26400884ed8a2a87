-- Messages after each partition's last offset committed before 2026-04-01 UTC.
WITH c AS (
  SELECT "partition", max("offset") AS committed
  FROM meter_topic WHERE msg_time < TIMESTAMP '2026-04-01 00:00:00' GROUP BY "partition")
SELECT m."partition", m."offset", m.msg_time
FROM meter_topic m LEFT JOIN c USING ("partition")
WHERE c.committed IS NULL OR m."offset" > c.committed
