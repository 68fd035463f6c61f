SELECT record_id, carrier, tailnum, origin, dest, airport_name, lat, lon, alt, tz
FROM flights
LEFT JOIN airports ON faa = dest
