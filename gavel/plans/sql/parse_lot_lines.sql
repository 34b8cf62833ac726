-- One lot per text line holding a VIN, each field the first match on the line.
WITH t AS (
  SELECT url, string_split(string_agg(text, chr(10) ORDER BY page_no), chr(10)) AS lines
  FROM (SELECT DISTINCT url, page_no, text FROM document_pages) GROUP BY url),
l AS (SELECT url, generate_subscripts(lines, 1) - 1 AS line_no, unnest(lines) AS line FROM t),
v AS (SELECT url, line_no, line, nullif(regexp_extract(line, '[A-HJ-NPR-Z0-9]{17}'), '') AS vin FROM l),
h AS (SELECT *, regexp_replace(split_part(line, vin, 2), '^\s+|\s+$', '', 'g') AS after_vin FROM v WHERE vin IS NOT NULL)
SELECT url, CAST(line_no AS INTEGER) AS line_no,
  TRY_CAST(nullif(regexp_extract(line, '\b[0-9]{1,2}\b'), '') AS INTEGER) AS lot_number,
  TRY_CAST(nullif(regexp_extract(line, '\b(19[6-9][0-9]|20[0-2][0-9])\b'), '') AS INTEGER) AS model_year,
  CAST(NULL AS VARCHAR) AS make,
  nullif(regexp_extract(line, '\b[a-zA-Z0-9]{6,8}\b'), '') AS license_plate,
  nullif(regexp_extract(line, '\b[A-Z]{2}\b'), '') AS state,
  vin,
  CASE WHEN regexp_matches(after_vin, '\w') THEN after_vin END AS lienholder_name
FROM h
