-- Per upcoming month: distinct vehicles and those with fresh statistics.
WITH up AS (
  SELECT DISTINCT CAST(date_trunc('month', s.auction_date) AS DATE) AS month, d.make, d.model, d.model_year AS year
  FROM auction_list_staging s JOIN auction_list_decoded d USING (vin)
  WHERE s.auction_date >= DATE '2026-01-01'),
fresh AS (SELECT DISTINCT make, model, year FROM car_aggregates
          WHERE last_updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00')
SELECT up.month, count(*) AS vehicles, count(f.make) AS fresh,
  CAST(count(f.make) AS DOUBLE) / count(*) AS share
FROM up LEFT JOIN fresh f ON f.make = up.make AND f.model = up.model AND f.year = up.year
GROUP BY up.month
