-- Row count of Silver against a minimum of one row.
SELECT count(*) AS row_count, CAST(1 AS BIGINT) AS min_rows, count(*) >= 1 AS passed
FROM silver_readings
