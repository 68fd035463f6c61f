SELECT listing_no, streetaddress, listprice, salescloseprice
FROM listings
WHERE listprice IS NOT NULL OR salescloseprice IS NOT NULL
