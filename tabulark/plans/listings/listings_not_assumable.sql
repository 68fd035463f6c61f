SELECT listing_no, streetaddress, salescloseprice, assumablemortgage
FROM listings
WHERE coalesce(assumablemortgage, '') NOT IN ('Yes w/ Qualifying', 'Yes w/No Qualifying')
