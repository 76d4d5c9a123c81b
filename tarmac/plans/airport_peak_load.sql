-- The 60 minutes with the most departures and arrivals of each airport and UTC day.
WITH movement AS (
  SELECT DISTINCT flight_id, 0 AS arrival, departure_airport AS airport, actual_departure AT TIME ZONE 'UTC' AS t FROM flights
  UNION SELECT flight_id, 1, arrival_airport, actual_arrival AT TIME ZONE 'UTC' FROM flights
), load AS (
  SELECT airport, t, count(*) OVER w AS load, sum(arrival) OVER w AS arrivals FROM movement WHERE airport IS NOT NULL AND t IS NOT NULL
  WINDOW w AS (PARTITION BY airport ORDER BY t RANGE BETWEEN CURRENT ROW AND INTERVAL '59 minutes 59.999999 seconds' FOLLOWING)
)
SELECT t::DATE AS observation_dt, airport, count(*) OVER d AS movements, load AS peak_movements, t AT TIME ZONE 'UTC' AS peak_start, arrivals::BIGINT AS peak_arrivals
FROM load WINDOW d AS (PARTITION BY airport, t::DATE)
QUALIFY row_number() OVER (PARTITION BY airport, t::DATE ORDER BY load DESC, t) = 1
