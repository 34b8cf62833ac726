-- Three models per make with the highest median price.
WITH m AS (SELECT make, model, CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price, count(*) AS n
           FROM car_prices GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY make ORDER BY median_price DESC, model) AS INTEGER) AS rank FROM m)
SELECT make, rank, model, median_price, n FROM r WHERE rank <= 3
