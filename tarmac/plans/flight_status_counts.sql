-- Status counts of [2025-02-14, 2025-02-15) UTC stamped with load time 2025-02-15 00:00.
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status,
       count(*) AS cnt, TIMESTAMP '2025-02-15 00:00:00' AS loaded_dttm
FROM flights
WHERE departure_time >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
  AND departure_time < TIMESTAMPTZ '2025-02-15 00:00:00+00'
GROUP BY 1, 2, 3
