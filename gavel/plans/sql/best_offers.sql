-- Offers that no other of the same vehicle beats on price and mileage.
SELECT make, model, year, price, mileage, last_updated FROM car_prices
QUALIFY mileage < coalesce(min(mileage) OVER (PARTITION BY make, model, year ORDER BY price, mileage
                                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), mileage + 1)
