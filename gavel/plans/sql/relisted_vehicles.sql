-- VINs offered in two or more distinct auctions.
SELECT vin, count(DISTINCT url) AS auctions, count(*) AS lots,
  min(auction_date) AS first_date, max(auction_date) AS last_date
FROM auction_list_staging GROUP BY vin HAVING count(DISTINCT url) >= 2
