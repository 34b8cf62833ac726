-- Observations in the six months before each upcoming auction of a decoded lot.
WITH l AS (
  SELECT DISTINCT s.vin, s.auction_date, d.make, d.model, d.model_year AS year
  FROM auction_list_staging s JOIN auction_list_decoded d USING (vin)
  WHERE s.auction_date >= DATE '2026-01-01')
SELECT l.vin, l.auction_date, l.make, l.model, l.year, count(p.price) AS n,
  CAST(quantile_cont(p.price, 0.5) AS DOUBLE) AS median_price
FROM l LEFT JOIN car_prices p
  ON p.make = l.make AND p.model = l.model AND p.year = l.year
 AND p.last_updated >= CAST(l.auction_date - INTERVAL 6 MONTH AS TIMESTAMP) AT TIME ZONE 'UTC'
 AND p.last_updated < CAST(l.auction_date AS TIMESTAMP) AT TIME ZONE 'UTC'
GROUP BY ALL
