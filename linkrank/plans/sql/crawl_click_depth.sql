WITH RECURSIVE parsed AS (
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
depths(title, depth) USING KEY (title) AS (
  SELECT title, 0 FROM pages WHERE title = 'Front_Page'
  UNION
  SELECT p.title, min(d.depth) + 1
  FROM depths d JOIN entries e ON e.src = d.title JOIN pages p ON p.title = e.dst
  WHERE p.title NOT IN (SELECT title FROM recurring.depths)
  GROUP BY p.title
),
before AS (
  SELECT d.title, min(s.title) AS via
  FROM depths d JOIN entries e ON e.dst = d.title JOIN depths s ON s.title = e.src AND s.depth + 1 = d.depth
  GROUP BY d.title
)
SELECT title, depth, via FROM pages LEFT JOIN depths USING (title) LEFT JOIN before USING (title)
