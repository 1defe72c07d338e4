WITH entries AS (SELECT DISTINCT * FROM load_manifests)
SELECT run_id,
       json_object('tables', list(table_name ORDER BY position))::VARCHAR AS summary,
       list(table_name ORDER BY position) AS table_names,
       count(*)::INT AS table_count,
       coalesce(sum(row_count), 0)::BIGINT AS total_rows,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
FROM entries
GROUP BY run_id
