-- Least-squares price on mileage per vehicle with 3+ rows and 2+ mileages.
SELECT make, model, year, count(*) AS n, regr_slope(price, mileage) AS slope,
  regr_intercept(price, mileage) AS intercept,
  CASE WHEN var_pop(price) > 0 THEN power(corr(price, mileage), 2) END AS r2
FROM car_prices GROUP BY ALL HAVING count(*) >= 3 AND count(DISTINCT mileage) >= 2
