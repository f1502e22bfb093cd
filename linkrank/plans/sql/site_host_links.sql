WITH w AS (
  SELECT title, page_id, host FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY page_id DESC) AS rn FROM site_pages)
  WHERE rn = 1
),
l AS (
  SELECT link_id, src_page_id, dst_title FROM (
    SELECT *, row_number() OVER (PARTITION BY link_id) AS rn FROM site_links)
  WHERE rn = 1
)
SELECT s.host AS src_host, d.host AS dst_host, count(*)::BIGINT AS entries,
       count(DISTINCT s.page_id)::BIGINT AS src_pages, count(DISTINCT d.page_id)::BIGINT AS dst_pages
FROM l JOIN w s ON l.src_page_id = s.page_id JOIN w d ON d.title = l.dst_title
GROUP BY s.host, d.host
