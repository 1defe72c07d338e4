WITH entries AS (SELECT DISTINCT * FROM load_manifests),
loads AS (
    SELECT run_id, position, workspace_id, table_name,
           [c FOR c IN layout IF c.name IS NOT NULL AND c.type IS NOT NULL] AS now,
           lag(run_id) OVER in_order AS previous_run_id,
           lag(position) OVER in_order AS previous_position
    FROM entries JOIN load_runs USING (run_id)
    WHERE exit_code = 0 AND layout IS NOT NULL AND published_at IS NOT NULL
    WINDOW in_order AS (PARTITION BY workspace_id, table_name ORDER BY published_at, run_id, position)
),
types AS (
    SELECT run_id, position, c.name AS column_name, arg_min(c.type, place) AS type
    FROM (SELECT run_id, position, unnest(now) AS c, generate_subscripts(now, 1) AS place FROM loads)
    GROUP BY ALL
),
earlier AS (
    SELECT loads.run_id, loads.position, column_name, type
    FROM loads JOIN types ON types.run_id = previous_run_id AND types.position = previous_position
),
compared AS (
    SELECT run_id, position, column_name, earlier.type AS old_type, types.type AS new_type
    FROM earlier FULL JOIN types USING (run_id, position, column_name)
)
SELECT run_id, position, column_name, workspace_id, table_name, previous_run_id,
       CASE WHEN old_type IS NULL
            THEN 'added' WHEN new_type IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       old_type, new_type
FROM compared JOIN loads USING (run_id, position)
WHERE previous_run_id IS NOT NULL AND old_type IS DISTINCT FROM new_type
