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
)
SELECT run_id,
       CASE WHEN regexp_full_match(run_id, '0[0-9a-f]{31}')
            THEN epoch_ms(('0x' || left(run_id, 12))::BIGINT) END AS started_at,
       CASE WHEN exit_code IS NULL THEN 'unfinished'
            WHEN exit_code <> 0 THEN 'failed'
            WHEN is_ok THEN 'ok'
            ELSE 'no_summary' END AS status,
       last_line,
       CASE WHEN is_ok THEN json_array_length(doc, '$.tables')::INT END AS table_count,
       CASE WHEN is_ok AND json_type(doc, '$.sandbox_id') = 'VARCHAR'
            THEN doc ->> '$.sandbox_id' END AS sandbox_id
FROM judged
