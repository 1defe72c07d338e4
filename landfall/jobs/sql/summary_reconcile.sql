WITH endings AS (
    SELECT *, nullif(regexp_extract(trim(stdout, E' \t\r\n'), '[^\r\n]*$'), '') AS last_line FROM load_runs
),
parsed AS (
    SELECT *, CASE WHEN json_valid(last_line)
                   THEN CASE WHEN json_type(last_line) = 'OBJECT' THEN last_line::JSON END END AS doc
    FROM endings
),
judged AS (
    SELECT *,
           exit_code = 0 AND json_type(doc, '$.tables') = 'ARRAY'
               AND list_has_all(['VARCHAR'], json_type(doc, '$.tables[*]')) AS is_ok
    FROM parsed
),
ok_runs AS (SELECT run_id, doc ->> '$.tables[*]' AS names FROM judged WHERE is_ok),
reported AS (
    SELECT run_id, (generate_subscripts(names, 1) - 1)::INT AS position, unnest(names) AS reported_table
    FROM ok_runs
),
recorded AS (
    SELECT DISTINCT run_id, position, table_name AS recorded_table FROM load_manifests JOIN ok_runs USING (run_id)
)
SELECT run_id, position, reported_table, recorded_table,
       CASE WHEN recorded_table IS NULL THEN 'not_recorded'
            WHEN reported_table IS NULL THEN 'not_reported'
            ELSE 'different_name' END AS problem
FROM reported FULL JOIN recorded USING (run_id, position)
WHERE reported_table IS DISTINCT FROM recorded_table
