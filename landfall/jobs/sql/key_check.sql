WITH different_rows AS (
    SELECT 'purchases' AS table_name, id, n FROM (SELECT *, count(*) AS n FROM purchases GROUP BY ALL)
    UNION ALL SELECT 'customers', id, n FROM (SELECT *, count(*) AS n FROM customers GROUP BY ALL)
    UNION ALL SELECT 'inventory', id, n FROM (SELECT *, count(*) AS n FROM inventory GROUP BY ALL)
)
SELECT table_name, id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       sum(n)::BIGINT AS row_count, count(*) AS distinct_rows
FROM different_rows
GROUP BY table_name, id
HAVING id IS NULL OR sum(n) > 1
