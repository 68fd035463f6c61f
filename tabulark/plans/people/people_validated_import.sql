WITH cut AS (
    SELECT line_id,
           regexp_full_match(line, '("[^"]*"|[^",]*)(,("[^"]*"|[^",]*)){2}') AS well_formed,
           regexp_extract(line, '^("[^"]*"|[^",]*),("[^"]*"|[^",]*),("[^"]*"|[^",]*)$',
                          ['name', 'age', 'city']) AS raw
    FROM people_lines
), checked AS (
    SELECT line_id, trim(raw.name, '"') AS name, trim(raw.city, '"') AS city,
           TRY_CAST(regexp_extract(raw.age, '^"? *([+-]?[0-9]{1,9}) *"?$', 1) AS INTEGER) AS age,
           CASE WHEN NOT well_formed THEN 'malformed'
                WHEN name = '' THEN 'no_name'
                WHEN age IS NULL THEN 'bad_age'
                WHEN city = '' THEN 'no_city'
                ELSE 'ok' END AS status
    FROM cut
)
SELECT line_id, status,
       CASE WHEN status = 'ok' THEN name END AS name,
       CASE WHEN status = 'ok' THEN age END AS age,
       CASE WHEN status = 'ok' THEN city END AS city
FROM checked
