SELECT line_id,
       TRY_CAST(split_part(line, chr(9), 1) AS INTEGER) AS col1,
       TRY_CAST(split_part(line, chr(9), 2) AS INTEGER) AS col2
FROM point_lines
WHERE regexp_matches(line, '^-?[0-9]{1,9}\t-?[0-9]{1,9}(\t|$)')
