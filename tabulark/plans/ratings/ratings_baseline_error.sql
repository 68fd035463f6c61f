WITH ratings AS (
    SELECT line_id,
           TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS user_id,
           TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS item_id,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS rating
    FROM rating_lines
    WHERE regexp_matches(line, '^[0-9]{1,18},[0-9]{1,18},[0-9](\.[0-9]+)?(,|$)')
), latest AS (
    SELECT *, line_id = max(line_id) OVER (PARTITION BY user_id) AS held_out
    FROM ratings
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, item_id)
), item_means AS (
    SELECT item_id, avg(rating) AS prediction FROM latest WHERE NOT held_out GROUP BY item_id
)
SELECT count(*) FILTER (NOT held_out) AS n_train, count(*) FILTER (held_out) AS n_held_out,
       count(prediction) FILTER (held_out) AS n_scored,
       avg((rating - prediction) ^ 2) FILTER (held_out) AS mse
FROM latest
LEFT JOIN item_means USING (item_id)
