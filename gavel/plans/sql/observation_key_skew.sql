-- The twenty vehicles with the most observations.
WITH c AS (SELECT make, model, year, count(*) AS n FROM car_prices GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY n DESC, make, model, year) AS INTEGER) AS rank, make, model, year, n,
  CAST(n AS DOUBLE) / (SELECT count(*) FROM car_prices) AS share
FROM c ORDER BY rank LIMIT 20
