WITH RECURSIVE received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records)
),
nodes AS (
    SELECT resource, record_id, child.key AS path, child.type, child.value
    FROM received, json_each(doc) AS child
    WHERE resource IS NOT NULL
    UNION ALL
    SELECT resource, record_id,
           parent.path || CASE parent.type WHEN 'ARRAY' THEN '[]' ELSE '.' || child.key END,
           child.type, child.value
    FROM (SELECT * FROM nodes WHERE type IN ('OBJECT', 'ARRAY')) AS parent, json_each(parent.value) AS child
)
SELECT resource, path,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN lower(type)
            WHEN regexp_full_match(value::VARCHAR, '-?\d+') THEN 'integer'
            ELSE 'float' END AS kind,
       count(*) AS value_count,
       count(DISTINCT record_id) AS record_count
FROM nodes
GROUP BY ALL
