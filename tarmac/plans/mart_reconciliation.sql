-- Reconciliation of the 2025-02-14 mart with its input.
WITH rows_in AS (
  SELECT * FROM flights
  WHERE departure_time >= TIMESTAMPTZ '2025-02-14 00:00:00+00'
    AND departure_time < TIMESTAMPTZ '2025-02-15 00:00:00+00'
), c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status, count(*) AS cnt
  FROM rows_in GROUP BY 1, 2, 3
), h AS (
  SELECT iata_code, count(*) AS holders FROM airports GROUP BY iata_code
), g AS (
  SELECT c.cnt, coalesce(h.holders, 0) AS k FROM c LEFT JOIN h ON c.departure_airport IS NOT DISTINCT FROM h.iata_code
)
SELECT DATE '2025-02-14' AS observation_dt,
       (SELECT count(*) FROM rows_in) AS interval_rows,
       coalesce(sum(cnt), 0)::BIGINT AS counted_rows,
       count(*) AS groups,
       count(*) FILTER (WHERE k > 0) AS matched_groups,
       coalesce(sum(k), 0)::BIGINT AS mart_rows,
       coalesce(sum(cnt * k), 0)::BIGINT AS mart_cnt_sum,
       coalesce(sum(cnt) FILTER (WHERE k = 0), 0)::BIGINT AS unmatched_rows
FROM g
