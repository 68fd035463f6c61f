SELECT record_id, tailnum, origin, dest, carrier, distance
FROM flights
WHERE distance > 1000
