-- Lots, mean and median vehicle age per auction year.
SELECT CAST(year(auction_date) AS INTEGER) AS auction_year, count(*) AS lots,
  avg(year(auction_date) - model_year) AS mean_age,
  CAST(quantile_cont(year(auction_date) - model_year, 0.5) AS DOUBLE) AS median_age
FROM auction_list_staging WHERE model_year IS NOT NULL GROUP BY 1
