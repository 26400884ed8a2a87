-- Rows minus distinct meter ids, a null id counting as one value.
SELECT dup AS duplicates, dup = 0 AS passed
FROM (SELECT count(*) - count(DISTINCT meter_id)
             - CASE WHEN count(*) > count(meter_id) THEN 1 ELSE 0 END AS dup
      FROM silver_readings)
