WITH ordinary AS (
    SELECT * EXCLUDE (streetnumbernumeric, unitnumber, property_class),
           ln(CASE WHEN salescloseprice > 0 THEN salescloseprice END) AS log_salescloseprice
    FROM listings
    WHERE coalesce(assumablemortgage, '') NOT IN ('Yes w/ Qualifying', 'Yes w/No Qualifying')
), plausible AS (
    SELECT *
    FROM ordinary
    QUALIFY abs(log_salescloseprice - avg(log_salescloseprice) OVER ())
            < 3 * stddev_samp(log_salescloseprice) OVER ()
)
SELECT * EXCLUDE (listing_no)
FROM plausible
WHERE COLUMNS(*) IS NOT NULL
QUALIFY listing_no = min(listing_no) OVER (PARTITION BY streetaddress)
