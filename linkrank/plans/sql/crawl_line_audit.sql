WITH shaped AS (
  SELECT file_name, line,
         row_number() OVER (PARTITION BY split_part(line, chr(9), 1) ORDER BY file_name DESC, line_no DESC) AS rn
  FROM crawl_lines
)
SELECT file_name,
  count(*)::BIGINT AS lines,
  count(*) FILTER (WHERE strpos(line, chr(9)) = 0)::BIGINT AS no_tab_lines,
  count(*) FILTER (WHERE ends_with(line, chr(9)) AND length(line) - length(replace(line, chr(9), '')) >= 2)::BIGINT AS trailing_tab_lines,
  count(*) FILTER (WHERE regexp_matches(line, chr(9) || chr(9) || '(?s:.)*[^' || chr(9) || ']'))::BIGINT AS empty_field_lines,
  count(*) FILTER (WHERE starts_with(line, chr(9)))::BIGINT AS empty_title_lines,
  count(*) FILTER (WHERE rn > 1)::BIGINT AS superseded_lines
FROM shaped GROUP BY file_name
