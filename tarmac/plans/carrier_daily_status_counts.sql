-- Rows per UTC departure day, carrier and raw status.
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, carrier, status, count(*) AS cnt
FROM flights WHERE departure_time IS NOT NULL
GROUP BY 1, 2, 3
