-- Rows per make and 5,000-wide price band.
SELECT make, CAST(floor(price / 5000) * 5000 AS BIGINT) AS band_start, count(*) AS n
FROM car_prices GROUP BY ALL
