WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records)
),
cells AS (
    SELECT resource, record_id, cell.key AS field_name, list_position(json_keys(doc), cell.key) AS place,
           CASE WHEN cell.type NOT IN ('BIGINT', 'UBIGINT') THEN nullif(cell.type, 'NULL')
                WHEN try_cast(cell.value::VARCHAR AS BIGINT) IS NULL THEN 'DOUBLE'
                ELSE 'BIGINT' END AS kind
    FROM received, json_each(doc) AS cell
    WHERE resource IS NOT NULL
)
SELECT resource, field_name,
       (row_number() OVER (PARTITION BY resource ORDER BY min([record_id, place])) - 1)::INT AS position,
       CASE WHEN bool_and(kind = 'BIGINT') THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS field_type,
       count(kind) AS value_count
FROM cells
GROUP BY resource, field_name
