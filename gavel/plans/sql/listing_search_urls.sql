-- Market search address of each stale vehicle.
WITH v AS (
  SELECT DISTINCT d.make, d.model, d.model_year AS year FROM auction_list_decoded d
  WHERE d.vin IN (SELECT vin FROM auction_list_staging WHERE auction_date >= DATE '2026-01-01')),
s AS (SELECT * FROM v WHERE NOT EXISTS (
  SELECT 1 FROM car_aggregates a WHERE a.make = v.make AND a.model = v.model AND a.year = v.year
    AND a.last_updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00'))
SELECT make, model, year,
  'https://www.listings.example/results?make=' || lower(regexp_replace(make, '[^\pL\pN\pM_]+', '', 'g'))
  || '&model=' || lower(regexp_replace(model, '[^\pL\pN\pM_]+', '', 'g'))
  || '&zip=10706&localization=country&minyear=' || year || '&maxyear=' || year AS url
FROM s
