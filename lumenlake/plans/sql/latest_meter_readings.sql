-- Each meter's latest reading; ties to the largest value (NaN first), then the smallest building.
SELECT meter_id, building, consumption_kwh, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY meter_id
                                   ORDER BY "timestamp" DESC, consumption_kwh DESC, building ASC) AS rn
      FROM silver_readings)
WHERE rn = 1
