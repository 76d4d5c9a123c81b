-- Days whose rows arrived at or after the next UTC midnight.
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, count(*) AS late_rows,
       max(recorded_at) AS last_recorded_at, count(DISTINCT departure_airport) AS late_airports
FROM flights
WHERE departure_time IS NOT NULL
  AND recorded_at >= CAST(CAST(departure_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY 1
