WITH cut AS (
    SELECT line_id,
           CASE WHEN regexp_full_match(line || ';', '(("[^"]*"|[^";]*);)+')
                THEN [trim(raw, '"')
                      FOR raw IN regexp_extract_all(line || ';', '("[^"]*"|[^";]*);', 1)]
                ELSE [] END AS fields
    FROM sms_lines
    WHERE replace(line, ' ', '') <> ''
)
SELECT line_id,
       TRY_CAST(regexp_extract(fields[1], '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS id,
       nullif(fields[2], '') AS text,
       TRY_CAST(regexp_extract(fields[3], '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS label,
       len(fields) = 3 AND id IS NOT NULL AND text IS NOT NULL AND label IS NOT NULL AS complete
FROM cut
