SELECT record_id, origin, dest, distance,
       row_number() OVER (ORDER BY distance DESC NULLS LAST, record_id) AS sort_position
FROM flights
ORDER BY sort_position
