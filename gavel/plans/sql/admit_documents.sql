-- Per distinct fetched URL: usable PDF or not, and its save name.
WITH f AS (SELECT DISTINCT url, status_code, content_type, content_disposition FROM fetches),
a AS (
  SELECT *, coalesce(status_code < 400 AND content_type IS NOT NULL
         AND contains(content_type, 'application/pdf')
         AND (content_disposition IS NULL OR contains(content_disposition, 'filename=')), false) AS admitted
  FROM f)
SELECT url, admitted,
  CASE WHEN NOT admitted THEN NULL
       WHEN content_disposition IS NULL THEN regexp_extract(url, '([^/]*)$', 1)
       ELSE substr(content_disposition, instr(content_disposition, 'filename=') + 9) END AS filename
FROM a
