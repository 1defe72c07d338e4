WITH entries AS (SELECT DISTINCT * FROM load_manifests)
SELECT run_id,
       CASE WHEN exit_code IS NULL THEN 'open'
            WHEN exit_code <> 0 THEN 'failed'
            WHEN count(position) > 0 AND list(position ORDER BY position) = range(count(position)) THEN 'complete'
            ELSE 'entries_missing' END AS state,
       count(position)::INT AS table_count,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       max(published_at) AS last_published_at
FROM load_runs FULL JOIN entries USING (run_id)
GROUP BY run_id, exit_code
