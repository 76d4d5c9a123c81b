-- Seven-calendar-day rolling departures per airport, for days with flights.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, count(*) AS day_cnt
  FROM flights WHERE departure_time IS NOT NULL GROUP BY 1, 2
)
SELECT a.observation_dt, a.departure_airport, a.day_cnt,
       sum(b.day_cnt)::BIGINT AS cnt_7d, CAST(count(*) AS INTEGER) AS active_days_7d
FROM c a JOIN c b
  ON b.departure_airport IS NOT DISTINCT FROM a.departure_airport
 AND b.observation_dt BETWEEN a.observation_dt - INTERVAL 6 DAY AND a.observation_dt
GROUP BY 1, 2, 3
