-- How often each decoded attribute is known.
WITH u AS (
  UNPIVOT (SELECT * EXCLUDE (vin) FROM auction_list_decoded) ON COLUMNS(*) INTO NAME "column" VALUE v)
SELECT "column", (SELECT count(*) FROM auction_list_decoded) AS rows,
  count(*) FILTER (WHERE v = 'Not Applicable') AS sentinel,
  count(*) FILTER (WHERE v = '') AS empty,
  (SELECT count(*) FROM auction_list_decoded) - count(*) AS nulls,
  CAST((SELECT count(*) FROM auction_list_decoded) - count(*) FILTER (WHERE v = 'Not Applicable')
       - count(*) FILTER (WHERE v = '') - ((SELECT count(*) FROM auction_list_decoded) - count(*)) AS DOUBLE)
    / (SELECT count(*) FROM auction_list_decoded) AS filled_share
FROM u GROUP BY "column"
