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
targets AS (SELECT dst, count(*) AS entries FROM entries GROUP BY dst),
meant AS (
  SELECT plain, title AS page FROM (
    SELECT plain, title, row_number() OVER (PARTITION BY plain ORDER BY entries DESC, title) AS rn FROM (
      SELECT title, coalesce(t.entries, 0) AS entries, lower(trim(nfc_normalize(title), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS plain
      FROM pages LEFT JOIN targets t ON t.dst = title))
  WHERE rn = 1
),
corrections AS (
  SELECT dst, page FROM (SELECT dst, lower(trim(nfc_normalize(dst), chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))) AS plain FROM targets WHERE dst NOT IN (SELECT title FROM pages)) JOIN meant USING (plain)
  WHERE plain <> ''
),
placed AS (SELECT title, unnest(links) AS dst, generate_subscripts(links, 1) AS place FROM pages),
repaired AS (
  SELECT title, list(coalesce(page, dst) ORDER BY place) AS links, count(page) AS repaired
  FROM placed LEFT JOIN corrections USING (dst) GROUP BY title
)
SELECT title, coalesce(r.links, []::VARCHAR[]) AS links, coalesce(repaired, 0) AS repaired FROM pages LEFT JOIN repaired r USING (title)
