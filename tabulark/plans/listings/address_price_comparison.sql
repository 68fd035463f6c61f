SELECT a.listing_no, a.streetaddress, a.salescloseprice,
       count(b.listing_no) AS n_others, avg(b.salescloseprice) AS others_mean_price
FROM listings AS a
LEFT JOIN listings AS b ON b.streetaddress = a.streetaddress AND b.listing_no <> a.listing_no
WHERE a.streetaddress IS NOT NULL
GROUP BY ALL
