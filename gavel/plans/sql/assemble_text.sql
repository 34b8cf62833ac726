-- Page texts in page order joined by a newline.
SELECT url, string_agg(text, chr(10) ORDER BY page_no) AS text
FROM (SELECT DISTINCT url, page_no, text FROM document_pages)
GROUP BY url
