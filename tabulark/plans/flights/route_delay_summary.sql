WITH timed AS (
    SELECT origin, dest,
           TRY_CAST(regexp_extract(air_time, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS air,
           TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr
    FROM flights
    WHERE distance > 1000
)
SELECT origin, dest, o.airport_name AS origin_name, d.airport_name AS dest_name,
       count(*) AS n_flights, avg(air) / 60 AS mean_hours, avg(arr) AS mean_arr_delay,
       avg(CAST(arr > 0 AS INTEGER)) AS late_share
FROM timed
LEFT JOIN airports AS o ON o.faa = origin
LEFT JOIN airports AS d ON d.faa = dest
GROUP BY ALL
