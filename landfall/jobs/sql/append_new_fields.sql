WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records WHERE resource = 'purchases')
)
SELECT record_id,
       CASE WHEN emitted_at < '2025-03-01' THEN 1 WHEN emitted_at < '2025-05-01' THEN 2 ELSE 3 END AS load_no,
       CASE WHEN json_type(doc, '$.till') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.till' AS BIGINT) END AS till,
       CASE WHEN json_type(doc, '$.channel') = 'VARCHAR' THEN doc ->> '$.channel' END AS channel,
       CASE WHEN json_type(doc, '$.discount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.discount')::DOUBLE END AS discount
FROM received
WHERE doc IS NOT NULL
