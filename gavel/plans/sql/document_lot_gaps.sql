-- Per staged document: lot rows, distinct lot numbers, their range, missing numbers, unnumbered rows.
SELECT url, min(auction_date) AS auction_date, count(*) AS lots, count(DISTINCT lot_number) AS numbers,
  min(lot_number) AS first_number, max(lot_number) AS last_number,
  count(*) FILTER (WHERE lot_number IS NULL) AS unnumbered,
  CAST(max(lot_number) - min(lot_number) + 1 - count(DISTINCT lot_number) AS BIGINT) AS missing_numbers
FROM auction_list_staging GROUP BY url
