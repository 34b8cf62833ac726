-- Observations outside the 1.5 IQR fences of their vehicle.
WITH q AS (SELECT make, model, year, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3
           FROM car_prices GROUP BY ALL HAVING count(*) >= 4)
SELECT p.make, p.model, p.year, p.price, p.mileage, q.q1, q.q3
FROM car_prices p JOIN q ON q.make = p.make AND q.model = p.model AND q.year = p.year
WHERE p.price < q.q1 - 1.5 * (q.q3 - q.q1) OR p.price > q.q3 + 1.5 * (q.q3 - q.q1)
