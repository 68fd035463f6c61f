WITH timed AS (
    SELECT carrier,
           TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr,
           TRY_CAST(regexp_extract(dep_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS dep
    FROM flights
), counts AS (
    SELECT carrier,
           count(*) FILTER (arr >= 15 AND dep >= 15) AS tp,
           count(*) FILTER (arr < 15 AND dep < 15) AS tn,
           count(*) FILTER (arr < 15 AND dep >= 15) AS fp,
           count(*) FILTER (arr >= 15 AND dep < 15) AS fn,
           avg(CAST(arr >= 15 AS INTEGER)) AS ones
    FROM timed
    WHERE arr IS NOT NULL AND dep IS NOT NULL
    GROUP BY carrier
)
SELECT carrier, tp, tn, fp, fn,
       (tp + tn) / (tp + tn + fp + fn) AS accuracy,
       tp / nullif(tp + fp, 0) AS precision_1,
       tn / nullif(tn + fn, 0) AS precision_0,
       tp / nullif(tp + fn, 0) AS recall_1,
       tn / nullif(tn + fp, 0) AS recall_0,
       ones * coalesce(precision_1, 0)
           + (1 - ones) * coalesce(precision_0, 0) AS weighted_precision,
       ones * coalesce(recall_1, 0) + (1 - ones) * coalesce(recall_0, 0) AS weighted_recall,
       ones * coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0)
           + (1 - ones) * coalesce(2 * tn / nullif(2 * tn + fp + fn, 0), 0) AS weighted_f1
FROM counts
