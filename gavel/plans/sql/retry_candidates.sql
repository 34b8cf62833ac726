-- Never-loaded failed URLs with an admissible fetch record.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY process_time DESC, status) AS rn,
                  count(*) OVER (PARTITION BY url) AS attempts,
                  bool_or(status = 'loaded_url') OVER (PARTITION BY url) AS ever_loaded
           FROM url_list)
SELECT url, status AS last_status, process_time AS last_attempt, attempts FROM r
WHERE rn = 1 AND status <> 'loaded_url' AND NOT ever_loaded
  AND url IN (SELECT url FROM fetches
              WHERE status_code < 400 AND content_type IS NOT NULL AND contains(content_type, 'application/pdf')
                AND (content_disposition IS NULL OR contains(content_disposition, 'filename=')))
