-- Lots per registration state and their share of all lots.
SELECT state, count(*) AS lots,
  CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM auction_list_staging) AS share
FROM auction_list_staging GROUP BY state
