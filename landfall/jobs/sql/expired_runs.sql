WITH entries AS (SELECT DISTINCT * FROM load_manifests),
spared AS (
    SELECT run_id FROM load_runs
    WHERE exit_code = 0 AND finished_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY finished_at DESC, run_id DESC) <= 3
)
SELECT run_id, workspace_id, finished_at, count(position)::INT AS table_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS freed_bytes
FROM load_runs LEFT JOIN entries USING (run_id)
WHERE finished_at < (SELECT max(finished_at) FROM load_runs) - INTERVAL 30 DAY AND run_id NOT IN (FROM spared)
GROUP BY ALL
