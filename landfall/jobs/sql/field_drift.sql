WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records)
),
dated AS (
    SELECT resource, strftime(emitted_at, '%Y-%m') AS month, doc
    FROM received
    WHERE resource IS NOT NULL AND emitted_at IS NOT NULL AND doc IS NOT NULL
),
months AS (
    SELECT *, lag(month) OVER (PARTITION BY resource ORDER BY month) AS previous
    FROM (SELECT DISTINCT resource, month FROM dated)
),
seen AS (
    SELECT DISTINCT resource, month, cell.key AS field_name,
           CASE WHEN cell.type = 'VARCHAR' THEN 'string'
                WHEN cell.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(cell.type) END AS kind
    FROM dated, json_each(doc) AS cell
    WHERE cell.type <> 'NULL'
),
kinds AS (SELECT resource, month, field_name, string_agg(kind, ',' ORDER BY kind) AS kinds FROM seen GROUP BY ALL)
SELECT m.resource, m.month, f.field_name,
       CASE WHEN b.kinds IS NULL
            THEN 'added' WHEN a.kinds IS NULL THEN 'dropped' ELSE 'retyped' END AS change,
       b.kinds AS kinds_before, a.kinds AS kinds_after
FROM months AS m
JOIN (SELECT DISTINCT resource, field_name FROM kinds) AS f USING (resource)
LEFT JOIN kinds AS b ON (b.resource, b.month, b.field_name) = (m.resource, m.previous, f.field_name)
LEFT JOIN kinds AS a ON (a.resource, a.month, a.field_name) = (m.resource, m.month, f.field_name)
WHERE m.previous IS NOT NULL AND b.kinds IS DISTINCT FROM a.kinds
