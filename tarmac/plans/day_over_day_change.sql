-- Each day's status count per airport against the previous calendar day's.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, status, count(*) AS cnt
  FROM flights WHERE departure_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT c.observation_dt, c.departure_airport, c.status, c.cnt,
       coalesce(p.cnt, 0) AS prev_cnt, c.cnt - coalesce(p.cnt, 0) AS change
FROM c LEFT JOIN c p
  ON p.observation_dt = c.observation_dt - INTERVAL 1 DAY
 AND p.departure_airport IS NOT DISTINCT FROM c.departure_airport
 AND p.status IS NOT DISTINCT FROM c.status
