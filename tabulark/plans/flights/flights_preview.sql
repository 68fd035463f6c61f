SELECT CAST(row_number() OVER (ORDER BY record_id) AS INTEGER) AS row_no,
       record_id, carrier, tailnum, origin, dest, arr_delay, distance
FROM flights
ORDER BY record_id
LIMIT 20
