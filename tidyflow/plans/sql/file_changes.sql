-- Item rows that a readable file has more or less often than the one before it under its name.
WITH readable AS (
  SELECT *, file_name AS source_file, TRY(decode(content)) AS text FROM landed_blobs
  WHERE ends_with(file_name, '.csv') AND TRY(decode(content)) IS NOT NULL),
chosen AS (SELECT landing_id AS file_id, source_file FROM readable),
file_lines AS (
  SELECT landing_id AS file_id, unnest(string_split(text, chr(10))) AS line, generate_subscripts(string_split(text, chr(10)), 1) AS line_no FROM readable),
lns AS (
  SELECT l.file_id, c.source_file, l.line_no, regexp_replace(l.line, '\r$', '') AS line,
         l.line_no = min(l.line_no) OVER (PARTITION BY l.file_id) AS is_first,
         row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) AS line_number
  FROM file_lines l JOIN chosen c USING (file_id)),
toks AS (
  SELECT *, regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS f
  FROM lns WHERE NOT is_first AND line <> ''),
flds AS (
  SELECT source_file, file_id, line_no, line_number, line, len(f) AS nf,
         list_transform(f, lambda x: CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS u
  FROM toks),
raw AS (
  SELECT source_file, file_id, line_no, line_number, line, nf,
         NULLIF(u[1], '') AS id, NULLIF(u[2], '') AS name, NULLIF(u[3], '') AS raw_value FROM flds),
items AS (
  SELECT source_file, file_id, line_no, line_number, line, id, name,
         CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') OR regexp_full_match(raw_value, ' *[+-]?(NaN|Infinity) *')
              THEN TRY_CAST(trim(raw_value) AS DOUBLE) END AS value,
         (nf <> 3 OR (raw_value IS NOT NULL AND NOT (regexp_full_match(raw_value, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                                                     OR regexp_full_match(raw_value, ' *[+-]?(NaN|Infinity) *')))) AS bad
  FROM raw),
counts AS (
  SELECT file_id, source_file, id, name, value + 0.0 AS value, count(*) AS n FROM items GROUP BY ALL),
followed AS (
  SELECT landing_id AS file_id, lead(landing_id) OVER (PARTITION BY file_name ORDER BY arrived_at, landing_id) AS next_id FROM readable),
signed AS (
  SELECT file_id AS landing_id, source_file, id, name, value, n FROM counts
  UNION ALL
  SELECT next_id, source_file, id, name, value, -n FROM counts JOIN followed USING (file_id) WHERE next_id IS NOT NULL)
SELECT landing_id, source_file AS file_name, id, name, value, CAST(sum(n) AS BIGINT) AS change
FROM signed GROUP BY ALL HAVING sum(n) <> 0
