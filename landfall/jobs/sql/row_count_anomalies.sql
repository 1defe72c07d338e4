WITH entries AS (SELECT DISTINCT * FROM load_manifests),
judged AS (
    SELECT run_id, position, workspace_id, table_name, row_count,
           quantile_disc(row_count, 0.5) OVER recent AS usual_rows
    FROM entries JOIN load_runs USING (run_id)
    WHERE exit_code = 0 AND row_count IS NOT NULL AND published_at IS NOT NULL
    WINDOW recent AS (
        PARTITION BY workspace_id, table_name ORDER BY published_at, run_id, position
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER recent = 5
)
SELECT *, CASE WHEN 2 * row_count::HUGEINT < usual_rows THEN 'drop' ELSE 'spike' END AS problem
FROM judged
WHERE 2 * row_count::HUGEINT < usual_rows OR row_count > 2 * usual_rows::HUGEINT
