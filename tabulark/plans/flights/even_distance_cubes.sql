SELECT record_id, distance,
       CAST(CAST(distance AS HUGEINT) * distance * distance AS DECIMAL(38, 0)) AS distance_cubed
FROM flights
WHERE (distance & 1) = 0
