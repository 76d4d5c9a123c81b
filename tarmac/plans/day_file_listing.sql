-- The files of folder 2025-02-14 with the greatest key marked latest.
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
SELECT DATE '2025-02-14' AS ds, object_key, file_name, size_bytes, last_modified, object_key = max(object_key) OVER () AS is_latest FROM f WHERE folder = '2025-02-14'
