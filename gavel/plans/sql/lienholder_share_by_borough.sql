-- Share of lots per borough with a non-blank lienholder.
SELECT borough, count(*) AS lots,
  count(*) FILTER (WHERE regexp_matches(lienholder_name, '\S')) AS liened,
  CAST(count(*) FILTER (WHERE regexp_matches(lienholder_name, '\S')) AS DOUBLE) / count(*) AS share
FROM auction_list_staging GROUP BY borough
