-- Lot counts with borough, year and month subtotals and a grand total.
SELECT CAST(grouping(borough) + grouping(auction_year) + grouping(auction_month) AS INTEGER) AS level,
  borough, auction_year, auction_month, count(*) AS lots
FROM (SELECT borough, CAST(year(auction_date) AS INTEGER) AS auction_year,
             CAST(month(auction_date) AS INTEGER) AS auction_month FROM auction_list_staging)
GROUP BY ROLLUP (borough, auction_year, auction_month)
