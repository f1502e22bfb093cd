WITH parsed AS (
  SELECT line_id, file_name, line_no,
         split_part(line, chr(9), 1) AS title,
         rtrim(substr(line, strpos(line, chr(9)) + 1), chr(9)) AS rest
  FROM crawl_lines
),
parsed_links AS (
  SELECT line_id, file_name, line_no, title,
         CASE WHEN rest = '' THEN []::VARCHAR[] ELSE string_split(rest, chr(9)) END AS links
  FROM parsed
),
pages AS (
  SELECT title, line_id, links FROM (
    SELECT *, row_number() OVER (PARTITION BY title ORDER BY file_name DESC, line_no DESC) AS rn
    FROM parsed_links)
  WHERE rn = 1
),
entries AS (
  SELECT title AS src, unnest(links) AS dst FROM pages
), nn AS (SELECT count(*)::DOUBLE AS n FROM crawl_lines),
deg AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM pages),
r0 AS (SELECT title, 1e0 / (SELECT n FROM nn) AS rank FROM pages),
r1 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r0 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r2 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r1 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r3 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r2 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r4 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r3 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r5 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r4 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r6 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r5 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r7 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r6 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r8 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM pages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r7 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
)
SELECT 0::INTEGER AS iteration, title, rank FROM r0
UNION ALL
SELECT 1::INTEGER AS iteration, title, rank FROM r1
UNION ALL
SELECT 2::INTEGER AS iteration, title, rank FROM r2
UNION ALL
SELECT 3::INTEGER AS iteration, title, rank FROM r3
UNION ALL
SELECT 4::INTEGER AS iteration, title, rank FROM r4
UNION ALL
SELECT 5::INTEGER AS iteration, title, rank FROM r5
UNION ALL
SELECT 6::INTEGER AS iteration, title, rank FROM r6
UNION ALL
SELECT 7::INTEGER AS iteration, title, rank FROM r7
UNION ALL
SELECT 8::INTEGER AS iteration, title, rank FROM r8
