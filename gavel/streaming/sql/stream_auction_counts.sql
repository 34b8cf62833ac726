-- Lots and distinct VINs per auction date and borough, all rows counted.
SELECT auction_date, borough, count(*) AS lots, count(DISTINCT vin) AS vins
FROM auction_list_staging GROUP BY ALL
