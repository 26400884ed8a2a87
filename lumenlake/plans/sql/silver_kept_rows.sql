-- Silver rows with a meter id, a building and consumption above zero (NaN counts as above).
SELECT meter_id, building, consumption_kwh, "timestamp"
FROM silver_readings
WHERE meter_id IS NOT NULL AND building IS NOT NULL AND consumption_kwh > 0
