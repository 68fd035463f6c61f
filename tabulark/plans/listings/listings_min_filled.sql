SELECT listing_no, streetaddress, salescloseprice,
       CAST(list_count([streetaddress, city, assumablemortgage, remarks])
            + list_count([listprice, salescloseprice, livingarea, bedrooms, yearbuilt])
            AS INTEGER) AS n_filled
FROM listings
WHERE n_filled >= 2
