-- All pairs of normalised lienholder names within one edit per five characters of the longer one.
WITH n AS (SELECT upper(trim(regexp_replace(lienholder_name, '\s+', ' ', 'g'))) AS name FROM auction_list_staging),
c AS (SELECT name, count(*) AS lots FROM n WHERE name IS NOT NULL AND name <> '' GROUP BY name)
SELECT a.name, b.name AS variant, CAST(levenshtein(a.name, b.name) AS INTEGER) AS distance, a.lots AS name_lots, b.lots AS variant_lots
FROM c a JOIN c b ON a.lots > b.lots OR (a.lots = b.lots AND a.name < b.name)
WHERE levenshtein(a.name, b.name) * 5 <= greatest(length(a.name), length(b.name))
