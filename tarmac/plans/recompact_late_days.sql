-- Landing days with files uploaded at or after the day ended.
WITH o AS (
  SELECT object_key, size_bytes, last_modified,
         regexp_extract(object_key, '[^/]*$') AS file_name,
         CASE WHEN starts_with(object_key, 'landing/flight_events/')
              THEN regexp_extract(substr(object_key, 23), '^(.*)/[^/]*$', 1) END AS folder
  FROM landing_objects
), l AS (
  SELECT *, CASE WHEN regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(folder AS DATE) END AS ds,
         starts_with(file_name, '_') OR starts_with(file_name, '.') AS hidden,
         NOT (file_name LIKE '%.csv') AS not_csv,
         size_bytes <= 0 AS empty
  FROM o
), f AS (
  SELECT * FROM l WHERE folder IS NOT NULL AND NOT hidden AND NOT not_csv AND NOT empty
)
, t AS (SELECT *, last_modified >= CAST(ds + INTERVAL 1 DAY AS TIMESTAMP) AT TIME ZONE 'UTC' AS late FROM f WHERE ds IS NOT NULL)
SELECT ds, count(*) FILTER (WHERE late) AS late_files, count(*) AS files,
       min(last_modified) FILTER (WHERE late) AS first_late, max(last_modified) FILTER (WHERE late) AS last_late,
       list_sort(list(object_key) FILTER (WHERE late)) AS late_keys
FROM t GROUP BY ds HAVING count(*) FILTER (WHERE late) > 0
