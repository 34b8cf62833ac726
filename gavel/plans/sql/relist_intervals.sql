-- Previous auction date of the same VIN and the gap in days.
WITH a AS (SELECT DISTINCT vin, url, auction_date FROM auction_list_staging),
p AS (SELECT a.vin, a.url, a.auction_date,
        (SELECT max(b.auction_date) FROM a b WHERE b.vin = a.vin AND b.auction_date < a.auction_date) AS prev_auction_date
      FROM a)
SELECT vin, url, auction_date, prev_auction_date,
  CAST(datediff('day', prev_auction_date, auction_date) AS INTEGER) AS gap_days
FROM p
