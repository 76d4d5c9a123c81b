-- Every raw status spelling: rows, distinct flights, folded text and share of all rows.
SELECT status, count(*) AS rows, count(DISTINCT flight_id) AS flights,
       lower(trim(status)) AS folded,
       count(*) / sum(count(*)) OVER () AS share
FROM flights
GROUP BY status
