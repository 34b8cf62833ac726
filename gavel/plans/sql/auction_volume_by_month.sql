-- Lots, distinct VINs and distinct auctions per month and borough.
SELECT CAST(date_trunc('month', auction_date) AS DATE) AS month, borough,
  count(*) AS lots, count(DISTINCT vin) AS vins, count(DISTINCT url) AS auctions
FROM auction_list_staging GROUP BY ALL
