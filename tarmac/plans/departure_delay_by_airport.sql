-- Delay (actual minus scheduled departure, minutes) per UTC day and airport.
WITH d AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport,
         (epoch_us(actual_departure) - epoch_us(departure_time)) / 60000000.0 AS delay
  FROM flights WHERE departure_time IS NOT NULL AND actual_departure IS NOT NULL
)
SELECT observation_dt, departure_airport, count(*) AS flights, avg(delay) AS avg_delay_min,
       max(delay) AS max_delay_min, count(*) FILTER (WHERE delay >= 15) AS delayed_15
FROM d GROUP BY 1, 2
