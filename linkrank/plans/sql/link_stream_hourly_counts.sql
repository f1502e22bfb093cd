SELECT date_trunc('hour', seen_at) AS window_start, dst_title,
  count(DISTINCT link_id)::BIGINT AS entries, count(DISTINCT src_page_id)::BIGINT AS sources
FROM site_links GROUP BY ALL
