WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records)
),
judged AS (
    SELECT received.*,
           CASE WHEN declared.resource IS NULL
                THEN 'unknown_resource' WHEN doc IS NULL THEN 'not_a_record' END
               AS problem
    FROM received
    LEFT JOIN source_resources AS declared
        ON declared.resource = received.resource AND regexp_full_match(declared.resource, '[a-z_][a-z0-9_]*')
)
SELECT record_id, CASE WHEN problem IS NULL THEN resource END AS table_name, problem, emitted_at,
       strlen(payload) AS payload_bytes
FROM judged
