-- Dictionary codes held by two or more rows or not in trimmed upper-case form.
SELECT iata_code, count(*) AS holders, list_sort(list(airport_id)) AS airport_ids,
       list_sort(list(type)) AS types, iata_code = upper(trim(iata_code, ' ')) AS clean
FROM airports
WHERE iata_code IS NOT NULL
GROUP BY iata_code
HAVING count(*) >= 2 OR NOT (iata_code = upper(trim(iata_code, ' ')))
