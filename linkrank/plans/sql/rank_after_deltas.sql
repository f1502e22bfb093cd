WITH valid AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY delta_id) AS rn FROM crawl_deltas
    WHERE line IS NOT NULL AND strpos(line, chr(9)) > 0)
  WHERE rn = 1
),
all_lines AS (
  SELECT 0 AS src, file_name, line_no, line FROM crawl_lines
  UNION ALL
  SELECT 1 AS src, file_name, line_no, line FROM valid
),
merged AS (
  SELECT title, links, src = 1 AS from_delta FROM (
    SELECT split_part(line, chr(9), 1) AS title, src,
           CASE WHEN rtrim(substr(line, strpos(line, chr(9)) + 1), chr(9)) = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(substr(line, strpos(line, chr(9)) + 1), chr(9)), chr(9)) END AS links,
           row_number() OVER (PARTITION BY split_part(line, chr(9), 1)
                              ORDER BY src DESC, file_name DESC, line_no DESC) AS rn
    FROM all_lines)
  WHERE rn = 1
),
nn AS (SELECT ((SELECT count(*) FROM crawl_lines) + (SELECT count(*) FROM valid))::DOUBLE AS n),
deg AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM merged),
r0 AS (SELECT title, 1e0 / (SELECT n FROM nn) AS rank FROM merged),
r1 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r0 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r2 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r1 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r3 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r2 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r4 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r3 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r5 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r4 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r6 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r5 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r7 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r6 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r8 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM merged p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r7 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
)
SELECT title, rank FROM r8 WHERE rank > 5e0 / (SELECT n FROM nn)
