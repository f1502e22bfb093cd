WITH fetches AS (
  SELECT title, page_id, fetched_at,
         row_number() OVER w AS place,
         lead(page_id) OVER w AS end_page_id,
         lead(fetched_at) OVER w AS ended_at
  FROM site_pages
  WINDOW w AS (PARTITION BY title ORDER BY page_id)
),
held AS (
  SELECT DISTINCT f.*, l.dst_title
  FROM site_links l JOIN fetches f ON l.src_page_id = f.page_id
),
numbered AS (
  SELECT *, place - row_number() OVER (PARTITION BY title, dst_title ORDER BY place) AS stretch
  FROM held
)
SELECT title, dst_title,
       min(page_id) AS first_page_id,
       last(end_page_id ORDER BY place) AS end_page_id,
       first(fetched_at ORDER BY place) AS added_at,
       last(ended_at ORDER BY place) AS ended_at
FROM numbered
GROUP BY title, dst_title, stretch
