WITH joined AS (
    SELECT carrier, planes.tailnum IS NOT NULL AS registered,
           TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr,
           TRY_CAST(regexp_extract(dep_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS dep,
           TRY_CAST(regexp_extract(air_time, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS air,
           TRY_CAST(regexp_extract(year_built, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS built
    FROM flights
    LEFT JOIN planes ON planes.tailnum = flights.tailnum
)
SELECT carrier, count(*) AS n_before,
       count(*) - count(arr) AS no_arr_delay,
       count(*) - count(dep) AS no_dep_delay,
       count(*) - count(air) AS no_air_time,
       count(*) FILTER (NOT registered) AS no_plane,
       count(*) FILTER (registered AND built IS NULL) AS no_plane_year,
       count(built) FILTER (arr IS NOT NULL AND dep IS NOT NULL AND air IS NOT NULL) AS n_after
FROM joined
GROUP BY carrier
