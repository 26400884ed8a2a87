-- Per building: readings with a meter id, and mean, total, largest and smallest consumption.
SELECT building,
       count(meter_id) AS total_readings,
       avg(consumption_kwh) AS average_consumption,
       sum(consumption_kwh) AS total_consumption,
       max(consumption_kwh) AS max_consumption,
       min(consumption_kwh) AS min_consumption
FROM silver_readings
GROUP BY building
