SELECT tailnum, count(*) AS n_flights
FROM flights
GROUP BY tailnum
