-- Seven-cell rows of table-route documents whose VIN cell holds a value.
WITH adm AS (
  SELECT DISTINCT url FROM fetches
  WHERE status_code < 400 AND content_type IS NOT NULL AND contains(content_type, 'application/pdf')
    AND (content_disposition IS NULL OR contains(content_disposition, 'filename='))),
tab AS (
  SELECT DISTINCT a.url FROM adm a JOIN document_cells c ON c.url = a.url
  WHERE c.table_no = 0 AND c.row_no = 0
    AND c.cells = ['#', 'YEAR', 'MAKE', 'PLATE#', 'ST', 'VEHICLE ID', 'LIENHOLDER']),
r AS (SELECT DISTINCT c.* FROM document_cells c JOIN tab USING (url)
      WHERE len(c.cells) = 7 AND c.cells[6] IS NOT NULL AND c.cells[6] <> '' AND c.cells[6] <> 'VEHICLE ID')
SELECT url, table_no, row_no,
  CASE WHEN regexp_full_match(cells[1], '[0-9]+') THEN TRY_CAST(cells[1] AS INTEGER) END AS lot_number,
  CASE WHEN regexp_full_match(cells[2], '[0-9]+') THEN TRY_CAST(cells[2] AS INTEGER) END AS model_year,
  nullif(cells[3], '') AS make, nullif(cells[4], '') AS license_plate, nullif(cells[5], '') AS state,
  nullif(cells[6], '') AS vin, nullif(cells[7], '') AS lienholder_name
FROM r
