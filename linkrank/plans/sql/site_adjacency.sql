WITH w AS (
  SELECT title, page_id, host FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY page_id DESC) AS rn FROM site_pages)
  WHERE rn = 1
),
l AS (
  SELECT link_id, src_page_id, dst_title, position FROM (
    SELECT *, row_number() OVER (PARTITION BY link_id) AS rn FROM site_links)
  WHERE rn = 1
),
ent AS (
  SELECT w.title AS src, w.page_id AS src_id, l.dst_title AS dst, l.link_id, l.position
  FROM l JOIN w ON l.src_page_id = w.page_id
),
adj AS (
  SELECT w.title, w.page_id, coalesce(a.links, []::VARCHAR[]) AS links
  FROM w LEFT JOIN (
    SELECT src_id, list(dst ORDER BY position, link_id) AS links FROM ent GROUP BY src_id
  ) a ON a.src_id = w.page_id
)
SELECT title, page_id, links FROM adj
