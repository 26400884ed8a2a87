-- Missing values per column of Silver (NaN counts as missing), with their share.
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE meter_id IS NULL) AS m,
         count(*) FILTER (WHERE building IS NULL) AS b,
         count(*) FILTER (WHERE consumption_kwh IS NULL OR isnan(consumption_kwh)) AS c,
         count(*) FILTER (WHERE "timestamp" IS NULL) AS ts
  FROM silver_readings)
SELECT 'meter_id' AS "column", m AS nulls, CASE WHEN n > 0 THEN m / n ELSE 0.0 END AS share FROM t
UNION ALL SELECT 'building', b, CASE WHEN n > 0 THEN b / n ELSE 0.0 END FROM t
UNION ALL SELECT 'consumption_kwh', c, CASE WHEN n > 0 THEN c / n ELSE 0.0 END FROM t
UNION ALL SELECT 'timestamp', ts, CASE WHEN n > 0 THEN ts / n ELSE 0.0 END FROM t
