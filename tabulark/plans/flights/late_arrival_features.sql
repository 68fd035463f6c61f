WITH joined AS (
    SELECT record_id, flight_year, flight_month, carrier, dest,
           TRY_CAST(regexp_extract(arr_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS arr,
           TRY_CAST(regexp_extract(dep_delay, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS dep,
           TRY_CAST(regexp_extract(air_time, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS air,
           TRY_CAST(regexp_extract(year_built, '^ *([+-]?[0-9]{1,9}) *$', 1) AS INTEGER) AS built
    FROM flights
    LEFT JOIN planes ON planes.tailnum = flights.tailnum
), complete AS (
    SELECT * FROM joined WHERE COLUMNS(*) IS NOT NULL AND TRY(flight_year - built) IS NOT NULL
), carriers AS (
    SELECT carrier, row_number() OVER (ORDER BY count(*) DESC, carrier) - 1 AS carrier_no,
           count(*) OVER () - 1 AS carrier_slots
    FROM complete
    GROUP BY carrier
), dests AS (
    SELECT dest, row_number() OVER (ORDER BY count(*) DESC, dest) - 1 AS dest_no,
           count(*) OVER () - 1 AS dest_slots
    FROM complete
    GROUP BY dest
), vectors AS (
    SELECT record_id, arr, 3 + carrier_slots + dest_slots AS width,
           list_filter([[0, flight_month],
                        [1, air],
                        [2 + carrier_no, CAST(carrier_no < carrier_slots AS INTEGER)],
                        [2 + carrier_slots + dest_no, CAST(dest_no < dest_slots AS INTEGER)],
                        [2 + carrier_slots + dest_slots, flight_year - built]],
                       lambda entry: entry[2] <> 0) AS entries
    FROM complete
    JOIN carriers USING (carrier)
    JOIN dests USING (dest)
)
SELECT record_id, CAST(arr > 0 AS INTEGER) AS label, CAST(width AS INTEGER) AS n_slots,
       [CAST(entry[1] AS INTEGER) FOR entry IN entries] AS slots,
       [CAST(entry[2] AS DOUBLE) FOR entry IN entries] AS slot_values
FROM vectors
