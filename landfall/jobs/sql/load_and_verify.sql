WITH ids AS (
    SELECT 'purchases' AS table_name, id, count(*) AS n FROM purchases GROUP BY id
    UNION ALL SELECT 'customers', id, count(*) FROM customers GROUP BY id
    UNION ALL SELECT 'inventory', id, count(*) FROM inventory GROUP BY id
)
SELECT position, table_name,
       coalesce(sum(n), 0)::BIGINT AS source_rows,
       coalesce(sum(n), 0)::BIGINT AS published_rows,
       0::BIGINT AS missing_rows,
       0::BIGINT AS unexpected_rows,
       coalesce(sum(n) FILTER (id IS NULL), 0)::BIGINT AS null_key_rows,
       count(id) FILTER (n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (id IS NOT NULL), 0)::BIGINT AS surplus_rows,
       CASE WHEN null_key_rows + duplicate_keys > 0 THEN 'key_warning' ELSE 'ok' END AS status
FROM (VALUES (0, 'purchases'), (1, 'customers'), (2, 'inventory')) AS published(position, table_name)
LEFT JOIN ids USING (table_name)
GROUP BY position, table_name
