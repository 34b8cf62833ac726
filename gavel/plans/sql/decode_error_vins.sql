-- Decoded VINs with a decoder error, its text and their lot count.
WITH f AS (SELECT DISTINCT vin, error_code FROM auction_list_decoded
           WHERE error_code NOT IN ('0', 'Not Applicable')),
t AS (SELECT vin, first(value ORDER BY ordinal) AS error_text FROM vin_attributes
      WHERE variable = 'Error Text' GROUP BY vin),
l AS (SELECT vin, count(*) AS lots FROM auction_list_staging GROUP BY vin)
SELECT f.vin, f.error_code, t.error_text, coalesce(l.lots, 0) AS lots
FROM f LEFT JOIN t USING (vin) LEFT JOIN l USING (vin)
