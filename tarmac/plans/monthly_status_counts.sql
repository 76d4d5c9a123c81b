-- Rows per UTC month (yyyyMM), airport and status, with active days.
SELECT strftime(CAST(departure_time AT TIME ZONE 'UTC' AS DATE), '%Y%m') AS month, departure_airport, status,
       count(*) AS cnt, count(DISTINCT CAST(departure_time AT TIME ZONE 'UTC' AS DATE)) AS days
FROM flights WHERE departure_time IS NOT NULL
GROUP BY 1, 2, 3
