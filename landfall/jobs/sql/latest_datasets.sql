SELECT workspace_id, table_name, run_id, label, location, row_count,
       count(DISTINCT run_id) OVER (PARTITION BY workspace_id, table_name) AS version_count
FROM load_manifests JOIN load_runs USING (run_id)
WHERE exit_code = 0
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, table_name ORDER BY finished_at DESC NULLS LAST, run_id DESC, position DESC
) = 1
