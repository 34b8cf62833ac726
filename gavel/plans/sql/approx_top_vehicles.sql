-- Up to twenty vehicles holding at least 0.5% of all observations, most observed first.
WITH c AS (SELECT make, model, year, count(*) AS n FROM car_prices GROUP BY ALL),
t AS (SELECT count(*) AS total FROM car_prices)
SELECT make, model, year, CAST(n AS DOUBLE) AS approx_n, CAST(n AS DOUBLE) / total AS share
FROM c, t WHERE CAST(n AS DOUBLE) / total >= 0.005
ORDER BY n DESC, make, model, year LIMIT 20
