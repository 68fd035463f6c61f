WITH cells AS (
    SELECT column_name, regexp_replace(coalesce(cell, ''), '^ +| +$', '', 'g') AS cell
    FROM flights UNPIVOT INCLUDE NULLS (
        cell FOR column_name
        IN (dep_time, dep_delay, arr_delay, carrier, tailnum, origin, dest, air_time)
    )
), names AS (
    SELECT unnest(['dep_time', 'dep_delay', 'arr_delay', 'carrier', 'tailnum', 'origin', 'dest',
                   'air_time']) AS column_name
), classed AS (
    SELECT column_name, na_is_null,
           CASE WHEN cell = '' OR (na_is_null AND cell = 'NA') THEN 'null'
                WHEN regexp_full_match(cell, '[+-]?[0-9]{1,9}') THEN 'integer'
                WHEN regexp_full_match(cell, '[+-]?[0-9]+(\.[0-9]+)?') THEN 'decimal'
                WHEN cell IS NOT NULL THEN 'other' END AS kind
    FROM (SELECT column_name, unnest([false, true]) AS na_is_null FROM names)
    LEFT JOIN cells USING (column_name)
)
SELECT column_name, na_is_null,
       count(*) FILTER (kind = 'null') AS n_null,
       count(*) FILTER (kind = 'integer') AS n_integer,
       count(*) FILTER (kind = 'decimal') AS n_decimal,
       count(*) FILTER (kind = 'other') AS n_other,
       CASE WHEN n_other > 0 OR n_null = count(kind) THEN 'string'
            WHEN n_decimal > 0 THEN 'double'
            ELSE 'int' END AS inferred_type
FROM classed
GROUP BY column_name, na_is_null
