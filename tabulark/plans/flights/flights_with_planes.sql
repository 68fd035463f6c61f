WITH joined AS (
    SELECT record_id, flights.tailnum, manufacturer, flight_year,
           TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr,
           TRY_CAST(regexp_extract(dep_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS dep,
           TRY_CAST(regexp_extract(air_time, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS air,
           TRY_CAST(regexp_extract(year_built, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS built
    FROM flights
    LEFT JOIN planes ON planes.tailnum = flights.tailnum
)
SELECT record_id, tailnum, manufacturer, built AS plane_year,
       TRY(flight_year - built) AS plane_age, CAST(arr > 0 AS INTEGER) AS label,
       arr IS NOT NULL AND dep IS NOT NULL AND air IS NOT NULL AND built IS NOT NULL AS complete
FROM joined
