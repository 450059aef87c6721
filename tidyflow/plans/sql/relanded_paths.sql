-- Landing paths that received more than one file.
SELECT coalesce(subdir || '/', '') || file_name AS path, CAST(count(*) AS BIGINT) AS n_landings,
       min(arrived_at) AS first_arrived_at, max(arrived_at) AS last_arrived_at
FROM landing_files GROUP BY 1 HAVING count(*) >= 2
