WITH joined AS (
    SELECT flights.tailnum, flight_year,
           TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr,
           TRY_CAST(regexp_extract(dep_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS dep,
           TRY_CAST(regexp_extract(air_time, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS air,
           TRY_CAST(regexp_extract(year_built, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS built
    FROM flights
    LEFT JOIN planes ON planes.tailnum = flights.tailnum
)
SELECT TRY(flight_year - built) AS plane_age, count(*) AS n_flights,
       count(DISTINCT tailnum) AS n_planes, avg(CAST(arr > 0 AS INTEGER)) AS late_share,
       avg(arr) AS mean_arr_delay, stddev_samp(arr) AS stddev_arr_delay
FROM joined
WHERE COLUMNS(*) IS NOT NULL
GROUP BY plane_age
