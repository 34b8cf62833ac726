-- Attempts and distinct URLs per UTC month and status.
SELECT CAST(date_trunc('month', timezone('UTC', process_time)) AS DATE) AS month, status,
  count(*) AS attempts, count(DISTINCT url) AS urls
FROM url_list GROUP BY ALL
