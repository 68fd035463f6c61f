SELECT count(*) AS n_rows, count(distance) AS n_distances,
       CAST(sum(distance) AS BIGINT) AS total_distance, avg(distance) AS mean_distance
FROM flights
