WITH cells AS (
    SELECT column_name, cell, cell - avg(cell) OVER (PARTITION BY column_name) AS gap
    FROM listings UNPIVOT (
        cell FOR column_name IN (listprice, salescloseprice, livingarea, bedrooms, yearbuilt)
    )
), names AS (
    SELECT unnest(['listprice', 'salescloseprice', 'livingarea', 'bedrooms', 'yearbuilt'])
           AS column_name
)
SELECT column_name, count(cell) AS n_values, avg(cell) AS mean, stddev_samp(cell) AS stddev,
       min(cell) AS min_value, max(cell) AS max_value,
       CASE WHEN min(cell) < max(cell) THEN avg(gap ^ 3) / avg(gap ^ 2) ^ 1.5 END AS skewness
FROM names
LEFT JOIN cells USING (column_name)
GROUP BY column_name
