WITH ids AS (
    SELECT 'purchases' AS table_name, id FROM purchases
    UNION SELECT 'landed_purchases', id FROM landed_purchases
    UNION SELECT 'customers', id FROM customers
),
neighbours AS (
    SELECT *, lag(id) OVER (PARTITION BY table_name ORDER BY id) AS previous FROM ids WHERE id IS NOT NULL
)
SELECT table_name, previous + 1 AS first_missing, id - 1 AS last_missing
FROM neighbours
WHERE previous + 1 < id
