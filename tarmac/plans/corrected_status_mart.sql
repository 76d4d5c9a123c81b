-- Flights (not rows) per UTC departure day, clean airport code and clean status, each as last recorded.
WITH current_row AS (
  SELECT departure_time, departure_airport, status FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY recorded_at DESC NULLS LAST, departure_time DESC NULLS LAST,
    departure_airport DESC NULLS LAST, status DESC NULLS LAST) = 1
), clean AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, upper(nullif(trim(departure_airport, ' '), '')) AS departure_airport,
         lower(nullif(trim(status, ' '), '')) AS status
  FROM current_row WHERE departure_time IS NOT NULL
), coded AS (
  SELECT upper(trim(iata_code, ' ')) AS code, type, name, iso_region FROM airports WHERE trim(iata_code, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY CASE type WHEN 'large_airport' THEN 0 WHEN 'medium_airport' THEN 1
    WHEN 'small_airport' THEN 2 WHEN 'closed' THEN 4 ELSE 3 END, airport_id) = 1
)
SELECT observation_dt, departure_airport, type, name, iso_region, status, count(*) AS cnt, TIMESTAMP '2025-04-01 00:00:00' AS loaded_dttm
FROM clean JOIN coded ON departure_airport = code GROUP BY ALL
