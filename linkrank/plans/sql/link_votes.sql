WITH st AS (
  SELECT line_id, iteration, split_part(line, chr(9), 1) AS title,
         string_split(rtrim(substr(line, strpos(line, chr(9)) + 1), chr(9)), chr(9)) AS f
  FROM state_lines
),
state AS (
  SELECT line_id, iteration, title, f[1]::DOUBLE AS rank, f[2:] AS links, f[1] AS rank_text FROM st
)
SELECT title AS src, unnest(links) AS dst, rank / len(links) AS vote FROM state
