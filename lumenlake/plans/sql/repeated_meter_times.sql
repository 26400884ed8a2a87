-- Meter-time pairs stored more than once, and how many distinct versions they hold.
SELECT meter_id, "timestamp", count(*) AS "rows",
       count(DISTINCT (building, CASE WHEN isnan(consumption_kwh) THEN 'NaN' ELSE CAST(consumption_kwh AS VARCHAR) END)) AS versions
FROM silver_readings
GROUP BY meter_id, "timestamp"
HAVING count(*) >= 2
