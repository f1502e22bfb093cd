WITH st AS (
  SELECT line_id, iteration, split_part(line, chr(9), 1) AS title,
         string_split(rtrim(substr(line, strpos(line, chr(9)) + 1), chr(9)), chr(9)) AS f
  FROM state_lines
),
state AS (
  SELECT line_id, iteration, title, f[1]::DOUBLE AS rank, f[2:] AS links, f[1] AS rank_text FROM st
), nn AS (SELECT count(*)::DOUBLE AS n FROM crawl_lines), spages AS (SELECT title, links FROM state), s3 AS (SELECT title, rank FROM state),
deg AS (SELECT title AS src, unnest(links) AS dst, len(links) AS d FROM spages),
r3 AS (SELECT title, rank FROM s3),
r4 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM spages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r3 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r5 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM spages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r4 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r6 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM spages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r5 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r7 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM spages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r6 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
),
r8 AS (
  SELECT p.title, 0.15e0 / (SELECT n FROM nn) + 0.8500000238418579e0 * coalesce(v.votes, 0e0) AS rank
  FROM spages p LEFT JOIN (
    SELECT e.dst, sum(q.rank / e.d) AS votes FROM deg e JOIN r7 q ON q.title = e.src GROUP BY e.dst
  ) v ON v.dst = p.title
)
SELECT r.title, r.rank, s.links FROM r8 r JOIN spages s ON s.title = r.title
