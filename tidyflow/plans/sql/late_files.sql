-- Files missed by runs that started between their modification and their arrival.
SELECT f.file_id, f.file_name, f.modified_at, f.arrived_at, CAST(count(*) AS BIGINT) AS runs_missed
FROM landing_files f JOIN ingest_runs r
  ON r.started_at > f.modified_at AND r.started_at < f.arrived_at
GROUP BY ALL
