-- Staging without exact repeated rows.
SELECT DISTINCT * FROM auction_list_staging
