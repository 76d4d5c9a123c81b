-- Airport days with fewer than half of the median daily rows of the 28 days before, where that is at least 5.
WITH c AS (
  SELECT CAST(departure_time AT TIME ZONE 'UTC' AS DATE) AS observation_dt, departure_airport, count(*) AS cnt
  FROM flights WHERE departure_time IS NOT NULL AND departure_airport IS NOT NULL GROUP BY ALL
), days AS (
  SELECT unnest(range(min(observation_dt), max(observation_dt) + 1, INTERVAL 1 DAY))::DATE AS observation_dt FROM c
), daily AS (
  SELECT observation_dt, departure_airport, coalesce(cnt, 0) AS cnt
  FROM days CROSS JOIN (SELECT DISTINCT departure_airport FROM c) LEFT JOIN c USING (observation_dt, departure_airport)
), judged AS (
  SELECT *, median(cnt) OVER (PARTITION BY departure_airport ORDER BY observation_dt ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS usual FROM daily
)
SELECT observation_dt, departure_airport, cnt, usual::DOUBLE AS usual FROM judged
WHERE usual >= 5 AND cnt < 0.5 * usual AND observation_dt >= (SELECT min(observation_dt) + 28 FROM days)
