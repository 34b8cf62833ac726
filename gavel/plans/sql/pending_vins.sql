-- Staged VINs without a decoded row.
SELECT DISTINCT vin FROM auction_list_staging s
WHERE NOT EXISTS (SELECT 1 FROM auction_list_decoded d WHERE d.vin = s.vin)
