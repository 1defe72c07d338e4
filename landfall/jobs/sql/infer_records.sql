WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records WHERE resource = 'refunds')
)
SELECT record_id,
       CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(doc, '$.purchase_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.purchase_id' AS BIGINT) END AS purchase_id,
       CASE WHEN json_type(doc, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN (doc ->> '$.amount')::DOUBLE END AS amount,
       CASE WHEN json_type(doc, '$.approved') = 'BOOLEAN'
            THEN (doc ->> '$.approved')::BOOLEAN END AS approved,
       doc ->> '$.ticket' AS ticket,
       doc ->> '$.reason' AS reason,
       doc ->> '$.auditor' AS auditor
FROM received
WHERE doc IS NOT NULL
