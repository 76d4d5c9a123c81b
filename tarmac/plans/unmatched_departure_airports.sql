-- Departure codes that no dictionary row carries, compared as exact text.
SELECT departure_airport, count(*) AS rows, count(departure_time) AS rows_with_time,
       min(CAST(departure_time AT TIME ZONE 'UTC' AS DATE)) AS first_day,
       max(CAST(departure_time AT TIME ZONE 'UTC' AS DATE)) AS last_day
FROM flights f
WHERE departure_airport IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM airports a WHERE a.iata_code = f.departure_airport)
GROUP BY departure_airport
