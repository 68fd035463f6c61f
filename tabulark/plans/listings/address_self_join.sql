SELECT a.listing_no AS left_no, b.listing_no AS right_no, streetaddress,
       a.salescloseprice AS left_price, b.salescloseprice AS right_price
FROM listings AS a
JOIN listings AS b USING (streetaddress)
