-- Departures per UTC day and UTC hour of day, with distinct airports.
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt,
       CAST(hour(departure_time AT TIME ZONE 'UTC') AS INTEGER) AS utc_hour,
       count(*) AS flights, count(DISTINCT departure_airport) AS airports
FROM flights WHERE departure_time IS NOT NULL
GROUP BY 1, 2
