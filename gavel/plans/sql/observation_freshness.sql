-- Rows, rows updated since 2025-07-01 and latest update per vehicle.
SELECT make, model, year, count(*) AS n,
  count(*) FILTER (WHERE last_updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00') AS recent,
  max(last_updated) AS latest
FROM car_prices GROUP BY ALL
