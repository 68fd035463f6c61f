SELECT record_id,
       TRY_CAST(regexp_extract(air_time, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS air_minutes,
       air_minutes / 60 AS duration_hours
FROM flights
