-- Well-formedness and check digit of each distinct staged VIN.
WITH v AS (SELECT vin, count(*) AS lots FROM auction_list_staging GROUP BY vin),
w AS (SELECT *, coalesce(regexp_full_match(vin, '[A-HJ-NPR-Z0-9]{17}'), false) AS well_formed,
             translate(vin, 'ABCDEFGHJKLMNPRSTUVWXYZ', '12345678123457923456789') AS d FROM v),
s AS (SELECT *, CASE WHEN well_formed THEN
        (CAST(d[1] AS INT) * 8 + CAST(d[2] AS INT) * 7 + CAST(d[3] AS INT) * 6 + CAST(d[4] AS INT) * 5
         + CAST(d[5] AS INT) * 4 + CAST(d[6] AS INT) * 3 + CAST(d[7] AS INT) * 2 + CAST(d[8] AS INT) * 10
         + CAST(d[10] AS INT) * 9 + CAST(d[11] AS INT) * 8 + CAST(d[12] AS INT) * 7 + CAST(d[13] AS INT) * 6
         + CAST(d[14] AS INT) * 5 + CAST(d[15] AS INT) * 4 + CAST(d[16] AS INT) * 3 + CAST(d[17] AS INT) * 2) % 11
        END AS r FROM w)
SELECT vin, well_formed,
  CASE WHEN well_formed THEN substr(vin, 9, 1) = CASE WHEN r = 10 THEN 'X' ELSE CAST(r AS VARCHAR) END END AS check_ok,
  lots
FROM s
