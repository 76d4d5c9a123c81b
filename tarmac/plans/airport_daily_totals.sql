-- Departures per UTC day and airport with distinct and NULL statuses.
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport,
       count(*) AS flights, count(DISTINCT status) AS statuses,
       count(*) FILTER (WHERE status IS NULL) AS null_status
FROM flights WHERE departure_time IS NOT NULL
GROUP BY 1, 2
