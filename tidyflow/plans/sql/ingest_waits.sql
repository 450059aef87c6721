-- Per day of arrival: files, files replaced unread, files without a run, and the waits of the others in seconds.
WITH found AS (
  SELECT f.file_id, f.file_name, f.arrived_at, min(r.run_id) AS run_id
  FROM landing_files f LEFT JOIN ingest_runs r ON r.started_at >= f.arrived_at
  WHERE f.subdir IS NULL AND ends_with(f.file_name, '.csv') GROUP BY ALL),
ranked AS (
  SELECT *, run_id IS NOT NULL AND row_number() OVER (PARTITION BY file_name, run_id ORDER BY arrived_at DESC, file_id DESC) > 1 AS replaced FROM found),
waits AS (
  SELECT ranked.*, CASE WHEN NOT replaced THEN (epoch_us(r.started_at) - epoch_us(arrived_at)) / 1e6 END AS wait
  FROM ranked LEFT JOIN ingest_runs r USING (run_id))
SELECT CAST(arrived_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS n_files, CAST(count(*) FILTER (WHERE replaced) AS BIGINT) AS n_replaced,
       CAST(count(*) FILTER (WHERE run_id IS NULL) AS BIGINT) AS n_waiting,
       quantile_disc(wait, 0.5) AS median_wait, quantile_disc(wait, 0.95) AS p95_wait, max(wait) AS max_wait
FROM waits GROUP BY ALL
