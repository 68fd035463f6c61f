WITH ratings AS (
    SELECT line_id,
           TRY_CAST(split_part(line, ',', 1) AS BIGINT) AS user_id,
           TRY_CAST(split_part(line, ',', 2) AS BIGINT) AS item_id,
           TRY_CAST(split_part(line, ',', 3) AS DOUBLE) AS rating
    FROM rating_lines
    WHERE regexp_matches(line, '^[0-9]{1,18},[0-9]{1,18},[0-9](\.[0-9]+)?(,|$)')
), latest AS (
    SELECT * FROM ratings QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id, item_id)
), centred AS (
    SELECT user_id, item_id, rating,
           round(rating - avg(rating) OVER (PARTITION BY user_id), 13) AS gap
    FROM latest
), unit AS (
    SELECT user_id, item_id,
           gap / nullif(sqrt(sum(gap * gap) OVER (PARTITION BY item_id)), 0) AS weight
    FROM centred
), similarities AS (
    SELECT a.item_id, b.item_id AS neighbour_id, sum(a.weight * b.weight) AS similarity,
           count(*) AS n_common
    FROM unit AS a
    JOIN unit AS b ON b.user_id = a.user_id AND b.item_id <> a.item_id
    GROUP BY a.item_id, b.item_id
    HAVING similarity > 0.000001
)
SELECT item_id,
       CAST(row_number() OVER (PARTITION BY item_id
                               ORDER BY round(similarity, 6) DESC, neighbour_id)
            AS INTEGER) AS neighbour_rank,
       neighbour_id, similarity, n_common
FROM similarities
QUALIFY neighbour_rank <= 10
