-- Per started hourly run: files found, processed and failed, rows written.
WITH 
runs AS (SELECT run_id, started_at FROM ingest_runs WHERE started_at IS NOT NULL),
top AS (
  SELECT file_id, file_name, arrived_at,
         lead(arrived_at) OVER (PARTITION BY file_name ORDER BY arrived_at, file_id) AS next_arrived_at
  FROM landing_files WHERE subdir IS NULL AND ends_with(file_name, '.csv')),
win AS (
  SELECT t.*, r.run_id, r.started_at FROM top t JOIN runs r
    ON r.started_at >= t.arrived_at AND (t.next_arrived_at IS NULL OR r.started_at < t.next_arrived_at)),
files AS (SELECT DISTINCT file_id, file_name AS source_file FROM win),
lns AS (
  SELECT l.file_id, c.source_file, l.line_no, regexp_replace(l.line, '\r$', '') AS line,
         l.line_no = min(l.line_no) OVER (PARTITION BY l.file_id) AS is_first,
         row_number() OVER (PARTITION BY l.file_id ORDER BY l.line_no) AS line_number
  FROM file_lines l JOIN files c USING (file_id)),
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
outcome AS (SELECT f.file_id, CAST(count(i.file_id) AS BIGINT) AS n_rows, count(*) FILTER (WHERE i.bad) = 0 AS ok
            FROM files f LEFT JOIN items i USING (file_id) GROUP BY f.file_id),
firsts AS (SELECT file_id, min(started_at) AS first_start FROM win GROUP BY file_id),
hits AS (
  SELECT w.run_id, o.ok, o.n_rows, w.started_at = f.first_start AS is_first
  FROM win w JOIN outcome o USING (file_id) JOIN firsts f USING (file_id)
  WHERE NOT o.ok OR w.started_at = f.first_start)
SELECT r.run_id,
       CAST(count(h.run_id) AS BIGINT) AS files_found,
       CAST(count(*) FILTER (WHERE h.ok) AS BIGINT) AS files_processed,
       CAST(count(*) FILTER (WHERE NOT h.ok) AS BIGINT) AS files_failed,
       CAST(coalesce(sum(h.n_rows) FILTER (WHERE h.ok), 0) AS BIGINT) AS rows_written
FROM runs r LEFT JOIN hits h USING (run_id) GROUP BY r.run_id
