SELECT streetaddress, listing_no, city, listprice, salescloseprice, livingarea
FROM listings
QUALIFY listing_no = min(listing_no) OVER (PARTITION BY streetaddress)
