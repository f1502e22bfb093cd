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
),
t0 AS (SELECT 0 AS i, title FROM r0 ORDER BY rank DESC, title ASC LIMIT 25),
t1 AS (SELECT 1 AS i, title FROM r1 ORDER BY rank DESC, title ASC LIMIT 25),
t2 AS (SELECT 2 AS i, title FROM r2 ORDER BY rank DESC, title ASC LIMIT 25),
t3 AS (SELECT 3 AS i, title FROM r3 ORDER BY rank DESC, title ASC LIMIT 25),
t4 AS (SELECT 4 AS i, title FROM r4 ORDER BY rank DESC, title ASC LIMIT 25),
t5 AS (SELECT 5 AS i, title FROM r5 ORDER BY rank DESC, title ASC LIMIT 25),
t6 AS (SELECT 6 AS i, title FROM r6 ORDER BY rank DESC, title ASC LIMIT 25),
t7 AS (SELECT 7 AS i, title FROM r7 ORDER BY rank DESC, title ASC LIMIT 25),
t8 AS (SELECT 8 AS i, title FROM r8 ORDER BY rank DESC, title ASC LIMIT 25),
tops AS (
SELECT * FROM t0
UNION ALL SELECT * FROM t1
UNION ALL SELECT * FROM t2
UNION ALL SELECT * FROM t3
UNION ALL SELECT * FROM t4
UNION ALL SELECT * FROM t5
UNION ALL SELECT * FROM t6
UNION ALL SELECT * FROM t7
UNION ALL SELECT * FROM t8
),
now AS (SELECT i, title FROM tops WHERE i >= 1),
prev AS (SELECT i + 1 AS i, title FROM tops WHERE i <= 7)
SELECT coalesce(a.i, b.i)::INTEGER AS iteration,
       count(*) FILTER (WHERE a.title IS NOT NULL AND b.title IS NOT NULL)::BIGINT AS overlap,
       count(*) FILTER (WHERE a.title IS NOT NULL AND b.title IS NULL)::BIGINT AS entered,
       count(*) FILTER (WHERE a.title IS NULL AND b.title IS NOT NULL)::BIGINT AS "left"
FROM now a FULL OUTER JOIN prev b ON a.i = b.i AND a.title = b.title
GROUP BY coalesce(a.i, b.i)
