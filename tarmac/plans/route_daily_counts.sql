-- Rows, distinct flight ids and cancellations per UTC day and route.
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, arrival_airport,
       count(*) AS flights, count(DISTINCT flight_id) AS distinct_flights,
       count(*) FILTER (WHERE status = 'Cancelled') AS cancelled
FROM flights WHERE departure_time IS NOT NULL
GROUP BY 1, 2, 3
