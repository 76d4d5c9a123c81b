-- Mart rows of 2025-01-01..2025-03-31 rolled up to airport type and status.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status, count(*) AS cnt
  FROM flights
  WHERE departure_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND departure_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  GROUP BY 1, 2, 3
), m AS (
  SELECT c.*, a.type FROM c JOIN airports a ON c.departure_airport IS NOT DISTINCT FROM a.iata_code
)
SELECT observation_dt, type, status, sum(cnt)::BIGINT AS cnt, count(*) AS mart_rows
FROM m GROUP BY 1, 2, 3
