-- Update batch keys given more than once, with distinct rows and the target rows they would hit.
WITH k AS (
  SELECT batch_id, meter_id, count(*) AS source_rows,
         count(DISTINCT (building, CASE WHEN isnan(consumption_kwh) THEN 'NaN' ELSE CAST(consumption_kwh AS VARCHAR) END, "timestamp")) AS distinct_rows
  FROM reading_updates GROUP BY batch_id, meter_id HAVING count(*) >= 2)
SELECT k.batch_id, k.meter_id, k.source_rows, k.distinct_rows,
       (SELECT count(*) FROM silver_readings s WHERE s.meter_id = k.meter_id) AS target_rows
FROM k
