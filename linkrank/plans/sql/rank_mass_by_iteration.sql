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
m1 AS (
  SELECT 1::INTEGER AS iteration,
    (SELECT sum(rank) FROM r1) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r0 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r0 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
),
m2 AS (
  SELECT 2::INTEGER AS iteration,
    (SELECT sum(rank) FROM r2) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r1 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r1 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
),
m3 AS (
  SELECT 3::INTEGER AS iteration,
    (SELECT sum(rank) FROM r3) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r2 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r2 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
),
m4 AS (
  SELECT 4::INTEGER AS iteration,
    (SELECT sum(rank) FROM r4) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r3 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r3 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
),
m5 AS (
  SELECT 5::INTEGER AS iteration,
    (SELECT sum(rank) FROM r5) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r4 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r4 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
),
m6 AS (
  SELECT 6::INTEGER AS iteration,
    (SELECT sum(rank) FROM r6) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r5 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r5 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
),
m7 AS (
  SELECT 7::INTEGER AS iteration,
    (SELECT sum(rank) FROM r7) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r6 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r6 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
),
m8 AS (
  SELECT 8::INTEGER AS iteration,
    (SELECT sum(rank) FROM r8) AS total_rank,
    (SELECT coalesce(sum(q.rank), 0e0) FROM r7 q JOIN pages p ON p.title = q.title WHERE len(p.links) = 0) AS dangling_loss,
    (SELECT coalesce(sum(q.rank / e.d), 0e0) FROM deg e JOIN r7 q ON q.title = e.src
       WHERE e.dst NOT IN (SELECT title FROM pages)) AS red_loss
)
SELECT * FROM m1
UNION ALL
SELECT * FROM m2
UNION ALL
SELECT * FROM m3
UNION ALL
SELECT * FROM m4
UNION ALL
SELECT * FROM m5
UNION ALL
SELECT * FROM m6
UNION ALL
SELECT * FROM m7
UNION ALL
SELECT * FROM m8
