-- Per upcoming auction: lots, priced lots and the sum of stored median prices.
WITH l AS (
  SELECT s.auction_date, s.borough, s.location_order, d.make, d.model, d.model_year
  FROM auction_list_staging s JOIN (SELECT DISTINCT * FROM auction_list_decoded) d USING (vin)
  WHERE s.auction_date >= DATE '2026-01-01')
SELECT l.auction_date, l.borough, l.location_order, count(*) AS lots,
  count(a.make) AS priced_lots, sum(a.median_price) AS est_value
FROM l LEFT JOIN car_aggregates a ON a.make = l.make AND a.model = l.model AND a.year = l.model_year
GROUP BY ALL
