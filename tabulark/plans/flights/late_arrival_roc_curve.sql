WITH timed AS (
    SELECT TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr,
           TRY_CAST(regexp_extract(dep_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS dep
    FROM flights
), steps AS (
    SELECT dep, count(*) FILTER (arr > 0) AS late, count(*) FILTER (arr <= 0) AS on_time
    FROM timed
    WHERE arr IS NOT NULL AND dep IS NOT NULL
    GROUP BY dep
), curve AS (
    SELECT dep AS threshold,
           CAST(sum(late) OVER (ORDER BY dep DESC) AS BIGINT) AS tp,
           CAST(sum(on_time) OVER (ORDER BY dep DESC) AS BIGINT) AS fp
    FROM steps
)
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM curve
