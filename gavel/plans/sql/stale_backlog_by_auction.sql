-- Per upcoming auction: lots, stale lots, stale vehicles and stale vehicles with a listing page.
WITH d AS (SELECT DISTINCT vin, make, model, model_year AS year FROM auction_list_decoded),
l AS (SELECT s.auction_date, s.borough, s.location_order, d.make, d.model, d.year
      FROM auction_list_staging s JOIN d USING (vin) WHERE s.auction_date >= DATE '2026-01-01'),
v AS (SELECT DISTINCT make, model, year FROM l),
stale AS (SELECT * FROM v WHERE NOT EXISTS (
  SELECT 1 FROM car_aggregates a WHERE a.make = v.make AND a.model = v.model AND a.year = v.year
    AND a.last_updated >= TIMESTAMPTZ '2025-07-01 00:00:00+00')),
pg AS (SELECT DISTINCT make, model, year FROM listing_pages),
f AS (SELECT l.*, st.make IS NOT NULL AS is_stale, pg.make IS NOT NULL AS has_page
      FROM l LEFT JOIN stale st ON st.make = l.make AND st.model = l.model AND st.year = l.year
             LEFT JOIN pg ON pg.make = l.make AND pg.model = l.model AND pg.year = l.year)
SELECT auction_date, borough, location_order, count(*) AS lots,
  count(*) FILTER (WHERE is_stale) AS stale_lots,
  count(DISTINCT CASE WHEN is_stale THEN (make, model, year) END) AS stale_vehicles,
  count(DISTINCT CASE WHEN is_stale AND has_page THEN (make, model, year) END) AS stale_with_page
FROM f GROUP BY ALL
