-- Upcoming vehicles whose statistics are missing, undated or older than six months.
WITH v AS (
  SELECT DISTINCT d.make, d.model, d.model_year AS year FROM auction_list_decoded d
  WHERE d.vin IN (SELECT vin FROM auction_list_staging WHERE auction_date >= DATE '2026-01-01'))
SELECT * FROM v WHERE NOT EXISTS (
  SELECT 1 FROM car_aggregates a WHERE a.make = v.make AND a.model = v.model AND a.year = v.year
    AND a.last_updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
