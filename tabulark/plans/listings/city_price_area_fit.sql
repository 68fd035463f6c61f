SELECT city, count(*) AS n_listings,
       CASE WHEN count(DISTINCT livingarea) > 1
            THEN regr_slope(salescloseprice, livingarea) END AS slope,
       CASE WHEN count(DISTINCT livingarea) > 1
            THEN regr_intercept(salescloseprice, livingarea) END AS intercept,
       CASE WHEN count(DISTINCT livingarea) > 1 AND count(DISTINCT salescloseprice) > 1
            THEN corr(salescloseprice, livingarea) END AS correlation
FROM listings
WHERE livingarea IS NOT NULL AND salescloseprice IS NOT NULL
GROUP BY city
