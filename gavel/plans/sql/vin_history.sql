-- Every auction appearance of every staged vehicle, numbered in date order.
WITH a AS (
  SELECT vin, url, auction_date, count(*) AS lots,
    list_sort(list_distinct(list(license_plate) FILTER (WHERE license_plate IS NOT NULL))) AS plates,
    list_sort(list_distinct(list(nullif(upper(trim(regexp_replace(lienholder_name, '\s+', ' ', 'g'))), ''))
      FILTER (WHERE nullif(upper(trim(regexp_replace(lienholder_name, '\s+', ' ', 'g'))), '') IS NOT NULL))) AS lienholders
  FROM auction_list_staging GROUP BY vin, url, auction_date)
SELECT vin, CAST(row_number() OVER (PARTITION BY vin ORDER BY auction_date, url) AS INTEGER) AS appearance,
  auction_date, url, lots, coalesce(plates, []) AS plates, coalesce(lienholders, []) AS lienholders
FROM a
