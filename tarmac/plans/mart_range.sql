-- Mart rows of every day from 2025-01-01 to 2025-03-31 with load time 2025-04-01 00:00.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status,
         count(*) AS cnt, TIMESTAMP '2025-04-01 00:00:00' AS loaded_dttm
  FROM flights
  WHERE departure_time >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND departure_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
  GROUP BY 1, 2, 3
)
SELECT c.observation_dt, c.departure_airport, a.type, a.name, a.iso_region, c.status, c.cnt, c.loaded_dttm
FROM c JOIN airports a ON c.departure_airport IS NOT DISTINCT FROM a.iata_code
