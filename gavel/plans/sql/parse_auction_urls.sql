-- Date, borough and location order read from each fetched or ledgered URL.
WITH u AS (SELECT url FROM fetches UNION SELECT url FROM url_list),
t AS (SELECT url, nullif(regexp_extract(url, '[0-9]{6,8}'), '') AS tok FROM u),
p AS (
  SELECT url, tok,
    CASE WHEN length(tok) = 6 AND regexp_full_match(tok, '(1[0-2]|0[1-9])(3[01]|[12][0-9]|0[1-9])([0-9]{2})') THEN
           try(make_date(CASE WHEN CAST(substr(tok, 5, 2) AS INTEGER) >= 69 THEN 1900 ELSE 2000 END
                         + CAST(substr(tok, 5, 2) AS INTEGER),
                         CAST(substr(tok, 1, 2) AS INTEGER), CAST(substr(tok, 3, 2) AS INTEGER)))
         WHEN length(tok) IN (7, 8) AND regexp_full_match(tok, '(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})') THEN
           CASE WHEN CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 3) AS INTEGER) >= 1 THEN
           try(make_date(CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 3) AS INTEGER),
                         CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 1) AS INTEGER),
                         CAST(regexp_extract(tok, '^(1[0-2]|0[1-9]|[1-9])(3[01]|[12][0-9]|0[1-9]|[1-9])([0-9]{4})$', 2) AS INTEGER))) END
    END AS auction_date
  FROM t)
SELECT url, auction_date,
  CASE WHEN contains(url, 'bronx') THEN 'bronx' WHEN contains(url, 'brooklyn') THEN 'brooklyn'
       WHEN contains(url, 'statenisland') THEN 'statenisland' WHEN contains(url, 'queens') THEN 'queens'
       WHEN contains(url, 'manhattan') THEN 'manhattan' END AS borough,
  coalesce(TRY_CAST(nullif(regexp_extract(url, '[-_]([0-9])[-_]', 1), '') AS INTEGER), 1) AS location_order,
  CASE WHEN tok IS NULL THEN 'missing_date' WHEN auction_date IS NULL THEN 'invalid_date' ELSE 'ok' END AS date_status
FROM p
