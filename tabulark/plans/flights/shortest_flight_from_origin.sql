SELECT count(*) AS n_flights, min(distance) AS min_distance
FROM flights
WHERE origin = 'PDX'
