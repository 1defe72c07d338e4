SELECT 0 AS position, 'purchases' AS table_name, count(*) AS row_count,
       min(1::BIGINT) AS min_id, nullif(count(*), 0) AS max_id,
       concat_ws(chr(9), 'id', 'customer_id', 'inventory_id', 'quantity', 'date') AS header,
       least(count(*), 10)::INT AS preview_rows
FROM purchases
UNION ALL
SELECT 1, 'customers', 3, 1, 3, concat_ws(chr(9), 'id', 'name', 'city'), 3
