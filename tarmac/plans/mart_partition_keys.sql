-- UTC departure days with their month and day partition keys and row counts.
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt,
       strftime(CAST(departure_time AT TIME ZONE 'UTC' AS DATE), '%Y%m') AS month,
       strftime(CAST(departure_time AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS day,
       count(*) AS rows
FROM flights WHERE departure_time IS NOT NULL
GROUP BY 1
