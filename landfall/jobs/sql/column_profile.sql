WITH cells(table_name, column_name, number, text) AS (
    SELECT 'purchases', 'id', id, id::VARCHAR FROM purchases
    UNION ALL SELECT 'purchases', 'customer_id', customer_id, customer_id::VARCHAR FROM purchases
    UNION ALL SELECT 'purchases', 'inventory_id', inventory_id, inventory_id::VARCHAR FROM purchases
    UNION ALL SELECT 'purchases', 'quantity', quantity, quantity::VARCHAR FROM purchases
    UNION ALL SELECT 'purchases', 'date', NULL, date FROM purchases
    UNION ALL SELECT 'customers', 'id', id, id::VARCHAR FROM customers
    UNION ALL SELECT 'customers', 'name', NULL, name FROM customers
    UNION ALL SELECT 'customers', 'city', NULL, city FROM customers
),
counts AS (SELECT *, count(*) AS n FROM cells GROUP BY ALL),
every_column AS (
    SELECT 'purchases' AS table_name, column_name FROM (DESCRIBE purchases)
    UNION ALL SELECT 'customers', column_name FROM (DESCRIBE customers)
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_count,
       count(text) AS distinct_count,
       any_value(text ORDER BY number, text) AS min_value,
       any_value(text ORDER BY number DESC, text DESC) AS max_value,
       any_value(text ORDER BY n DESC, number, text) AS top_value,
       coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_count
FROM every_column LEFT JOIN counts USING (table_name, column_name)
GROUP BY table_name, column_name
