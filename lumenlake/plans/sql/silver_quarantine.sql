-- Silver rows the filter drops, with the first rule they break.
SELECT meter_id, building, consumption_kwh, "timestamp",
       CASE WHEN meter_id IS NULL THEN 'meter_id:missing'
            WHEN building IS NULL THEN 'building:missing'
            ELSE 'consumption_kwh:not_positive' END AS reason
FROM silver_readings
WHERE meter_id IS NULL OR building IS NULL OR consumption_kwh IS NULL OR NOT (consumption_kwh > 0)
