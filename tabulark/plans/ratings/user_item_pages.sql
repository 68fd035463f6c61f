WITH ratings AS (
    SELECT line_id,
           TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS user_id,
           TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS item_id,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS rating
    FROM rating_lines
    WHERE regexp_matches(line, '^[0-9]{1,18},[0-9]{1,18},[0-9](\.[0-9]+)?(,|$)')
), paged AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY item_id) - 1) // 100 AS page_no
    FROM ratings
)
SELECT user_id, page_no, list(item_id ORDER BY item_id) AS item_ids
FROM paged
GROUP BY user_id, page_no
