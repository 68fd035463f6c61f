WITH logged AS (
    SELECT listing_no, salescloseprice,
           ln(CASE WHEN salescloseprice > 0 THEN salescloseprice END) AS log_price
    FROM listings
), bounded AS (
    SELECT *, avg(log_price) OVER () - 3 * stddev_samp(log_price) OVER () AS low_bound,
              avg(log_price) OVER () + 3 * stddev_samp(log_price) OVER () AS high_bound
    FROM logged
)
SELECT listing_no, salescloseprice,
       CASE WHEN log_price IS NULL THEN 'no_log'
            WHEN low_bound IS NULL THEN 'no_bounds'
            WHEN log_price <= low_bound THEN 'low'
            ELSE 'high' END AS reason,
       low_bound, high_bound
FROM bounded
WHERE NOT coalesce(log_price > low_bound AND log_price < high_bound, false)
