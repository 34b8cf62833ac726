-- Latest status per URL (ties to the smallest status), attempts, ever loaded.
WITH r AS (SELECT *, row_number() OVER (PARTITION BY url ORDER BY process_time DESC, status) AS rn,
                  count(*) OVER (PARTITION BY url) AS attempts,
                  bool_or(status = 'loaded_url') OVER (PARTITION BY url) AS ever_loaded
           FROM url_list)
SELECT url, status, process_time, attempts, ever_loaded FROM r WHERE rn = 1
