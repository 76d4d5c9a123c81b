-- 2025-02-14 status counts joined to every dictionary row with the same code; NULL matches NULL.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status,
         count(*) AS cnt, TIMESTAMP '2025-02-15 00:00:00' AS loaded_dttm
  FROM flights
  WHERE departure_time >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
    AND departure_time < TIMESTAMPTZ '2025-02-15 00:00:00+00'
  GROUP BY 1, 2, 3
)
SELECT c.observation_dt, c.departure_airport, a.type, a.name, a.iso_region, c.status, c.cnt, c.loaded_dttm
FROM c JOIN airports a ON c.departure_airport IS NOT DISTINCT FROM a.iata_code
