-- The corrected mart as of each UTC midnight, worked out whole, and where its counts differ from the midnight before.
WITH runs AS (
  SELECT unnest(range(min(recorded_at AT TIME ZONE 'UTC')::DATE + 1, max(recorded_at AT TIME ZONE 'UTC')::DATE + 2, INTERVAL 1 DAY)) AS run_at FROM flights
), codes AS (
  SELECT DISTINCT upper(trim(iata_code, ' ')) AS code FROM airports WHERE trim(iata_code, ' ') <> ''
), current_row AS (
  SELECT run_at, flight_id, max({'a': recorded_at AT TIME ZONE 'UTC', 'b': coalesce(departure_time AT TIME ZONE 'UTC', TIMESTAMP '0001-01-01'),
    'c': departure_airport IS NOT NULL, 'd': coalesce(departure_airport, ''), 'e': status IS NOT NULL, 'f': coalesce(status, '')}) AS r
  FROM flights JOIN runs ON recorded_at AT TIME ZONE 'UTC' < run_at GROUP BY ALL
), counts AS (
  SELECT run_at, r.b::DATE AS observation_dt, upper(trim(r.d, ' ')) AS departure_airport, lower(nullif(trim(r.f, ' '), '')) AS status, count(*) AS cnt
  FROM current_row JOIN codes ON code = upper(trim(r.d, ' ')) WHERE r.b > TIMESTAMP '0001-01-01' GROUP BY ALL
), sides AS (
  SELECT *, 0 AS before FROM counts
  UNION ALL SELECT * REPLACE (run_at + INTERVAL 1 DAY AS run_at), 1 FROM counts WHERE run_at < (SELECT max(run_at) FROM runs)
)
SELECT run_at AT TIME ZONE 'UTC' AS run_at, observation_dt, departure_airport, status,
       coalesce(sum(cnt) FILTER (WHERE before = 1), 0)::BIGINT AS cnt_before, coalesce(sum(cnt) FILTER (WHERE before = 0), 0)::BIGINT AS cnt_after
FROM sides GROUP BY ALL HAVING cnt_before <> cnt_after
