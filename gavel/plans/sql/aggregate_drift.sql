-- Stored median next to the median of stored observations.
WITH o AS (SELECT make, model, year, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS obs_median, count(*) AS n
           FROM car_prices GROUP BY ALL)
SELECT a.make, a.model, a.year, a.median_price AS agg_median, o.obs_median, o.n,
  CASE WHEN a.median_price <> 0 THEN (o.obs_median - a.median_price) / a.median_price END AS rel_diff
FROM car_aggregates a JOIN o ON o.make = a.make AND o.model = a.model AND o.year = a.year
