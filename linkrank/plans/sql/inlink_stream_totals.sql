SELECT dst_title, count(DISTINCT link_id)::BIGINT AS entries,
  count(DISTINCT src_page_id)::BIGINT AS sources, min(seen_at) AS first_seen, max(seen_at) AS last_seen
FROM site_links GROUP BY dst_title
