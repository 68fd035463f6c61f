WITH centred AS (
    SELECT *, listprice - avg(listprice) OVER () AS gap,
           CASE WHEN salescloseprice IS NOT NULL THEN livingarea END AS priced_area
    FROM listings
)
SELECT count(*) AS n_rows,
       (SELECT CAST(count(*) AS INTEGER) FROM (DESCRIBE listings)) AS n_columns,
       count(salescloseprice) AS price_count, avg(salescloseprice) AS price_mean,
       stddev_samp(salescloseprice) AS price_stddev,
       min(salescloseprice) AS price_min, max(salescloseprice) AS price_max,
       CASE WHEN count(DISTINCT listprice) > 1
            THEN avg(gap ^ 3) / avg(gap ^ 2) ^ 1.5 END AS listprice_skewness,
       CASE WHEN count(DISTINCT priced_area) > 1
            THEN regr_slope(salescloseprice, livingarea) END AS slope,
       CASE WHEN count(DISTINCT priced_area) > 1
            THEN regr_intercept(salescloseprice, livingarea) END AS intercept
FROM centred
