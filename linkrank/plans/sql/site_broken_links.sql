WITH w AS (
  SELECT title, page_id, host, http_status FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY page_id DESC) AS rn FROM site_pages)
  WHERE rn = 1
),
l AS (SELECT DISTINCT link_id, src_page_id, dst_title FROM site_links)
SELECT s.title AS src_title, s.host AS src_host, t.title AS dst_title, t.http_status, count(*)::BIGINT AS entries
FROM l JOIN w s ON l.src_page_id = s.page_id JOIN w t ON l.dst_title = t.title
WHERE t.http_status >= 400
GROUP BY ALL
