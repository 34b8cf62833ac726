-- Lots by borough and decoded body class; undecoded lots left out.
SELECT s.borough, nullif(d.body_class, 'Not Applicable') AS body_class, count(*) AS lots
FROM auction_list_staging s JOIN (SELECT DISTINCT * FROM auction_list_decoded) d USING (vin)
GROUP BY ALL
