-- Per UTC departure day: rows with defects that change or drop mart counts.
WITH known AS (SELECT DISTINCT iata_code FROM airports WHERE iata_code IS NOT NULL),
groups AS (
  SELECT f.*, (k.iata_code IS NOT NULL) AS is_known, count(*) AS copies
  FROM flights f LEFT JOIN known k ON f.departure_airport = k.iata_code
  GROUP BY ALL
)
SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt,
       sum(copies)::BIGINT AS rows,
       coalesce(sum(copies) FILTER (WHERE departure_airport IS NULL), 0)::BIGINT AS null_airport,
       coalesce(sum(copies) FILTER (WHERE status IS NULL), 0)::BIGINT AS null_status,
       coalesce(sum(copies) FILTER (WHERE departure_airport IS NOT NULL AND NOT is_known), 0)::BIGINT AS unknown_airport,
       sum(copies - 1)::BIGINT AS repeated_rows,
       coalesce(sum(copies) FILTER (WHERE departure_time IS NOT NULL AND recorded_at >=
           CAST(CAST(departure_time AT TIME ZONE 'UTC' AS DATE) + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC'), 0)::BIGINT AS late_rows
FROM groups
GROUP BY 1
