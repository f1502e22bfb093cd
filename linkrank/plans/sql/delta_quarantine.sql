SELECT delta_id, file_name, line_no, line,
  CASE WHEN line IS NULL THEN 'null' ELSE 'no_tab' END AS reason
FROM (SELECT *, row_number() OVER (PARTITION BY delta_id) AS rn FROM crawl_deltas
      WHERE line IS NULL OR strpos(line, chr(9)) = 0)
WHERE rn = 1
