-- Each status's share of an airport's departures per UTC day.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status, count(*) AS cnt
  FROM flights WHERE departure_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT observation_dt, departure_airport, status, cnt,
       sum(cnt) OVER (PARTITION BY observation_dt, departure_airport)::BIGINT AS airport_total,
       cnt / sum(cnt) OVER (PARTITION BY observation_dt, departure_airport) AS share
FROM c
