-- Raw flight rows of [2025-02-14, 2025-02-15) UTC with their UTC observation date.
SELECT flight_id, departure_time, CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt,
       departure_airport, status
FROM flights
WHERE departure_time >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
  AND departure_time < TIMESTAMPTZ '2025-02-15 00:00:00+00'
