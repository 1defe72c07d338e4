WITH entries AS (SELECT DISTINCT * FROM load_manifests)
SELECT entries.run_id, workspace_id,
       CASE WHEN load_runs.run_id IS NULL THEN 'unknown_run'
            WHEN exit_code IS NULL THEN 'unfinished'
            ELSE 'failed' END AS status,
       exit_code,
       count(*)::INT AS table_count,
       arg_max(table_name, position) AS last_table,
       coalesce(sum(row_count), 0)::BIGINT AS stranded_rows,
       coalesce(sum(size_bytes), 0)::BIGINT AS stranded_bytes
FROM entries LEFT JOIN load_runs ON load_runs.run_id = entries.run_id
WHERE exit_code IS DISTINCT FROM 0
GROUP BY ALL
