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
)
SELECT title FROM pages WHERE len(links) = 0
