-- Ten lienholders with the most lots, names normalised.
WITH n AS (SELECT upper(trim(regexp_replace(lienholder_name, '\s+', ' ', 'g'))) AS lienholder, vin
           FROM auction_list_staging),
c AS (SELECT lienholder, count(*) AS lots, count(DISTINCT vin) AS vins FROM n
      WHERE lienholder IS NOT NULL AND lienholder <> '' GROUP BY lienholder)
SELECT CAST(row_number() OVER (ORDER BY lots DESC, lienholder) AS INTEGER) AS rank, lienholder, lots, vins
FROM c ORDER BY rank LIMIT 10
