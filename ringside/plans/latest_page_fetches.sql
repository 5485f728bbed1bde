-- The latest fetch of every url.
SELECT url, page_id, fetched_at, http_status FROM (
  SELECT *, row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, page_id DESC) AS rn FROM web_pages
) WHERE rn = 1
