WITH binned AS (
    SELECT least(CAST(floor(10 * log10(salescloseprice)) AS INTEGER),
                 CAST(10 * length(CAST(salescloseprice AS VARCHAR)) - 1 AS INTEGER)) AS bin
    FROM listings
    WHERE salescloseprice > 0
)
SELECT bin, 10 ^ (bin / 10) AS lower_price, 10 ^ ((bin + 1) / 10) AS upper_price,
       count(*) AS n_listings, count(*) / sum(count(*)) OVER () AS share
FROM binned
GROUP BY bin
