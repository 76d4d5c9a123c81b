-- The four dictionary columns of every airport row.
SELECT type, name, iso_region, iata_code FROM airports
