SELECT origin, dest, count(*) AS n
FROM flights
GROUP BY origin, dest
