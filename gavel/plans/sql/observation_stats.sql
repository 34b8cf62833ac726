-- Per vehicle: rows, price and mileage extremes and exact medians, latest update.
SELECT make, model, year, count(*) AS n,
  max(price) AS max_price, min(price) AS min_price, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price,
  max(mileage) AS max_mileage, min(mileage) AS min_mileage, CAST(quantile_cont(mileage, 0.5) AS DOUBLE) AS median_mileage,
  max(last_updated) AS last_seen
FROM car_prices GROUP BY ALL
