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
), nn AS (SELECT count(*)::DOUBLE AS n FROM site_pages),
deg AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM adj),
r0 AS (SELECT title, 1e0 / (SELECT n FROM nn) AS rank FROM adj),
r1 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r0 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r2 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r1 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r3 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r2 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r4 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r3 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r5 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r4 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r6 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r5 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r7 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r6 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r8 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM adj p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r7 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
)
SELECT w.host, count(*)::BIGINT AS pages, sum(r.rank) AS total_rank, max(r.rank) AS max_rank
FROM r8 r JOIN w ON w.title = r.title GROUP BY w.host
