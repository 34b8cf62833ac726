-- Stored auction date, borough or location order that disagrees with the URL rules.
WITH c AS (SELECT url, auction_date, borough, location_order, count(*) AS lots
           FROM auction_list_staging GROUP BY ALL),
t AS (SELECT *, nullif(regexp_extract(url, '[0-9]{6,8}'), '') AS tok FROM c),
p AS (
  SELECT *,
    CASE WHEN length(tok) = 6 AND regexp_full_match(tok, '(1[0-2]|0[1-9])(3[01]|[12][0-9]|0[1-9])([0-9]{2})') THEN
           try(make_date(CASE WHEN CAST(substr(tok, 5, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                         + CAST(substr(tok, 5, 2) AS INTEGER),
                         CAST(substr(tok, 1, 2) AS INTEGER), CAST(substr(tok, 3, 2) AS INTEGER)))
         WHEN length(tok) IN (7, 8) AND regexp_full_match(tok, '(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})') THEN
           CASE WHEN CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 3) AS INTEGER) >= 1 THEN
           try(make_date(CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 3) AS INTEGER),
                         CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 1) AS INTEGER),
                         CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 2) AS INTEGER))) END
    END AS parsed_auction_date,
    CASE WHEN contains(url, 'bronx') THEN 'bronx' WHEN contains(url, 'brooklyn') THEN 'brooklyn'
         WHEN contains(url, 'statenisland') THEN 'statenisland' WHEN contains(url, 'queens') THEN 'queens'
         WHEN contains(url, 'manhattan') THEN 'manhattan' END AS parsed_borough,
    coalesce(TRY_CAST(nullif(regexp_extract(url, '[-_]([0-9])[-_]', 1), '') AS INTEGER), 1) AS parsed_location_order
  FROM t)
SELECT url, auction_date AS stored_auction_date, parsed_auction_date, borough AS stored_borough, parsed_borough,
  location_order AS stored_location_order, parsed_location_order, lots
FROM p
WHERE auction_date IS DISTINCT FROM parsed_auction_date OR borough IS DISTINCT FROM parsed_borough
   OR location_order IS DISTINCT FROM parsed_location_order
