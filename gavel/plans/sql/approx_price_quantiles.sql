-- Nearest-rank 10th, 50th and 90th price percentiles per vehicle (exact).
WITH h AS (SELECT make, model, year, price, count(*) AS c FROM car_prices WHERE price IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(c) OVER (PARTITION BY make, model, year ORDER BY price ROWS UNBOUNDED PRECEDING) AS cum,
             sum(c) OVER (PARTITION BY make, model, year) AS n
      FROM h)
SELECT make, model, year, CAST(max(n) AS BIGINT) AS n,
  CAST(min(price) FILTER (WHERE cum >= greatest(1, ceil(n * 0.1))) AS DOUBLE) AS p10,
  CAST(min(price) FILTER (WHERE cum >= greatest(1, ceil(n * 0.5))) AS DOUBLE) AS p50,
  CAST(min(price) FILTER (WHERE cum >= greatest(1, ceil(n * 0.9))) AS DOUBLE) AS p90
FROM r GROUP BY make, model, year
