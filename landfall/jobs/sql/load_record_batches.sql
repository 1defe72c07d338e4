WITH batches AS (
    SELECT DISTINCT batch_id,
           CASE WHEN json_valid(records)
                THEN CASE WHEN json_type(records) = 'ARRAY' THEN records::JSON END END AS list
    FROM record_batches
    WHERE resource = 'purchases'
),
elements AS (
    SELECT batch_id, generate_subscripts(docs, 1) - 1 AS place, unnest(docs) AS doc
    FROM (SELECT batch_id, json_extract(list, '$[*]') AS docs FROM batches)
)
SELECT batch_id, place::INT AS record_no,
       CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
       CASE WHEN json_type(doc, '$.customer_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.customer_id' AS BIGINT) END AS customer_id,
       CASE WHEN json_type(doc, '$.inventory_id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.inventory_id' AS BIGINT) END AS inventory_id,
       CASE WHEN json_type(doc, '$.quantity') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.quantity' AS BIGINT) END AS quantity,
       CASE WHEN json_type(doc, '$.date') = 'VARCHAR' THEN doc ->> '$.date' END AS date
FROM elements
WHERE json_type(doc) = 'OBJECT'
