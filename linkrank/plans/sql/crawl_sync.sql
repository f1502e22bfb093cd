WITH lines AS (
  SELECT 0 AS later, file_name, line_no, 0 AS removal, line_id AS id, line FROM crawl_lines
  UNION ALL
  SELECT DISTINCT 1, file_name, line_no, 0, delta_id, line FROM crawl_deltas WHERE strpos(line, chr(9)) > 0
),
records AS (
  SELECT later, file_name, line_no, removal, id, split_part(line, chr(9), 1) AS title,
         rtrim(substr(line, strpos(line, chr(9)) + 1), chr(9)) AS rest FROM lines
  UNION ALL
  SELECT DISTINCT 1, file_name, line_no, 1, removal_id, title, NULL FROM crawl_removals WHERE title IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY title ORDER BY later DESC, file_name DESC, line_no DESC, removal DESC, id DESC) AS rn,
         min(later) OVER (PARTITION BY title) AS added, min(removal) OVER (PARTITION BY title) AS never_a_page
  FROM records
)
SELECT title, CASE WHEN removal = 1 THEN NULL WHEN rest = '' THEN []::VARCHAR[] ELSE string_split(rest, chr(9)) END AS links,
       CASE WHEN removal = 1 THEN 'removed' WHEN added = 1 THEN 'added' WHEN later = 1 THEN 'updated' ELSE 'unchanged' END AS change
FROM ranked WHERE rn = 1 AND never_a_page = 0
