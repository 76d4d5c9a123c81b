-- The first ten status groups of 2025-02-14 by airport then status, NULL last.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status,
         count(*) AS cnt, TIMESTAMP '2025-02-15 00:00:00' AS loaded_dttm
  FROM flights
  WHERE departure_time >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
    AND departure_time < TIMESTAMPTZ '2025-02-15 00:00:00+00'
  GROUP BY 1, 2, 3
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY departure_airport COLLATE "C" ASC NULLS LAST, status COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank, *
  FROM c
)
SELECT rank, observation_dt, departure_airport, status, cnt, loaded_dttm FROM r WHERE rank <= 10
