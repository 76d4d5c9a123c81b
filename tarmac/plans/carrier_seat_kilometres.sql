-- Seats times great-circle distance per UTC departure month and carrier, each flight as last recorded.
WITH current_row AS (
  SELECT * FROM flights
  QUALIFY row_number() OVER (PARTITION BY flight_id ORDER BY recorded_at DESC NULLS LAST, departure_time DESC NULLS LAST, actual_departure DESC NULLS LAST,
    carrier DESC NULLS LAST, departure_airport DESC NULLS LAST, arrival_airport DESC NULLS LAST, seats DESC NULLS LAST) = 1
), place AS (
  SELECT upper(trim(iata_code, ' ')) AS code, radians(latitude_deg) AS lat, radians(longitude_deg) AS lon FROM airports WHERE trim(iata_code, ' ') <> ''
  QUALIFY row_number() OVER (PARTITION BY code ORDER BY CASE type WHEN 'large_airport' THEN 0 WHEN 'medium_airport' THEN 1
    WHEN 'small_airport' THEN 2 WHEN 'closed' THEN 4 ELSE 3 END, airport_id) = 1
), flown AS (
  SELECT strftime(departure_time AT TIME ZONE 'UTC', '%Y%m') AS month, carrier,
         CASE WHEN a.code IS NOT NULL AND b.code IS NOT NULL
           THEN seats * 6371 * acos(greatest(-1, least(1, sin(a.lat) * sin(b.lat) + cos(a.lat) * cos(b.lat) * cos(a.lon - b.lon)))) END AS km
  FROM current_row LEFT JOIN place a ON a.code = upper(trim(departure_airport, ' ')) LEFT JOIN place b ON b.code = upper(trim(arrival_airport, ' '))
  WHERE departure_time IS NOT NULL AND actual_departure IS NOT NULL
)
SELECT month, carrier, count(*) AS flights, coalesce(sum(km), 0) AS seat_km, count(*) - count(km) AS left_out FROM flown GROUP BY ALL
