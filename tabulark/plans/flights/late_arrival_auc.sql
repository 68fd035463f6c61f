WITH timed AS (
    SELECT TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr,
           TRY_CAST(regexp_extract(dep_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS dep,
           TRY_CAST(regexp_extract(air_time, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS air
    FROM flights
), ranked AS (
    SELECT arr > 0 AS late,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM timed
    WHERE arr IS NOT NULL AND dep IS NOT NULL AND air > 0
    WINDOW by_score AS (ORDER BY dep / air)
)
SELECT count(*) FILTER (late) AS n_late, count(*) FILTER (NOT late) AS n_on_time,
       (sum(mid_rank) FILTER (late) - n_late * (n_late + 1) / 2)
           / nullif(n_late * n_on_time, 0) AS auc
FROM ranked
