-- The ten airports with the most departures on each UTC day.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, count(*) AS flights
  FROM flights WHERE departure_time IS NOT NULL AND departure_airport IS NOT NULL GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY observation_dt ORDER BY flights DESC, departure_airport ASC) AS INTEGER) AS rank FROM c
)
SELECT observation_dt, rank, departure_airport, flights FROM r WHERE rank <= 10
