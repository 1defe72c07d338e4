WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records WHERE resource = 'purchases')
),
picked AS (
    SELECT record_id, doc,
           CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
           CASE WHEN json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.customer_id' AS BIGINT) END AS customer_id,
           CASE WHEN json_type(doc, '$.inventory_id') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.inventory_id' AS BIGINT) END AS inventory_id,
           CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
                THEN try_cast(doc ->> '$.quantity' AS BIGINT) END AS quantity,
           CASE WHEN json_type(doc, '$.date') = 'VARCHAR' THEN doc ->> '$.date' END AS date
    FROM received
),
typed AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
             THEN try_cast(date AS DATE) END AS date
    )
    FROM picked
)
SELECT * EXCLUDE (doc),
       CASE WHEN doc IS NULL THEN 'not_a_record'
            WHEN id IS NULL AND json_type(doc, '$.id') <> 'NULL' THEN 'id'
            WHEN customer_id IS NULL AND json_type(doc, '$.customer_id') <> 'NULL' THEN 'customer_id'
            WHEN inventory_id IS NULL AND json_type(doc, '$.inventory_id') <> 'NULL' THEN 'inventory_id'
            WHEN quantity IS NULL AND json_type(doc, '$.quantity') <> 'NULL' THEN 'quantity'
            WHEN date IS NULL AND json_type(doc, '$.date') <> 'NULL' THEN 'date'
       END AS problem
FROM typed
