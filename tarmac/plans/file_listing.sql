-- Every object under landing/flight_events/ with its listing columns and kind.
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
)
SELECT object_key, folder, file_name, ds, size_bytes, last_modified,
       NOT hidden AND NOT not_csv AND NOT empty AS is_landing_csv,
       CASE WHEN hidden THEN 'hidden' WHEN not_csv THEN 'not_csv' WHEN empty THEN 'empty'
            WHEN ds IS NULL THEN 'no_day_folder' END AS skip_reason
FROM l WHERE folder IS NOT NULL
