-- Price by vehicle age (2026 minus a four-digit year), per make and model.
SELECT make, model, CAST(2026 - CAST(year AS INTEGER) AS INTEGER) AS age, count(*) AS n,
  avg(price) AS mean_price, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price
FROM car_prices WHERE regexp_full_match(year, '[0-9]{4}') GROUP BY ALL
