-- Lienholders whose vehicles are staged again on a later date, names normalised.
WITH n AS (SELECT nullif(upper(trim(regexp_replace(lienholder_name, '\s+', ' ', 'g'))), '') AS lienholder, vin, auction_date
           FROM auction_list_staging),
held AS (SELECT lienholder, vin, min(auction_date) AS first_date FROM n WHERE lienholder IS NOT NULL GROUP BY ALL),
later AS (SELECT h.lienholder, h.vin,
                 (SELECT count(DISTINCT n.auction_date) FROM n WHERE n.vin = h.vin AND n.auction_date > h.first_date) AS again,
                 (SELECT count(*) FROM n WHERE n.vin = h.vin AND n.lienholder = h.lienholder
                  AND n.auction_date > h.first_date) AS same
          FROM held h)
SELECT lienholder, count(*) AS vins, count(*) FILTER (again > 0) AS returned_vins,
       count(*) FILTER (same > 0) AS same_lienholder_vins, CAST(sum(again) AS BIGINT) AS reappearances
FROM later GROUP BY lienholder HAVING count(*) FILTER (again > 0) > 0
