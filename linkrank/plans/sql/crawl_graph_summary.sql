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
),
pc AS (SELECT src, dst, count(*) AS c FROM entries GROUP BY src, dst)
SELECT
  (SELECT count(*) FROM crawl_lines)::BIGINT AS n,
  (SELECT count(*) FROM pages)::BIGINT AS pages,
  (SELECT coalesce(sum(c), 0) FROM pc)::BIGINT AS link_entries,
  (SELECT coalesce(sum(c), 0) FROM pc WHERE dst NOT IN (SELECT title FROM pages))::BIGINT AS red_entries,
  (SELECT coalesce(sum(c), 0) FROM pc WHERE src = dst)::BIGINT AS self_entries,
  (SELECT coalesce(sum(c - 1), 0) FROM pc)::BIGINT AS repeat_entries,
  (SELECT count(*) FROM pages WHERE len(links) = 0)::BIGINT AS dangling_pages,
  (SELECT count(*) FROM pages WHERE title NOT IN (SELECT dst FROM entries))::BIGINT AS no_inlink_pages
