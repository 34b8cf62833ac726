-- Table route when row 0 of table 0 holds exactly the seven lot headers.
WITH adm AS (
  SELECT DISTINCT url FROM fetches
  WHERE status_code < 400 AND content_type IS NOT NULL AND contains(content_type, 'application/pdf')
    AND (content_disposition IS NULL OR contains(content_disposition, 'filename='))),
hdr AS (SELECT DISTINCT url, cells FROM document_cells WHERE table_no = 0 AND row_no = 0)
SELECT a.url,
  CASE WHEN coalesce(h.cells = ['#', 'YEAR', 'MAKE', 'PLATE#', 'ST', 'VEHICLE ID', 'LIENHOLDER'], false)
       THEN 'table' ELSE 'text' END AS route
FROM adm a LEFT JOIN hdr h USING (url)
