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
)
SELECT title, links, from_delta FROM merged
