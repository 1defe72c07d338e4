SELECT 0 AS position, 'purchases' AS table_name,
       concat_ws(chr(9), 'id', 'customer_id', 'inventory_id', 'quantity', 'date') AS header,
       count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
       5 * count(*) - count(id) - count(customer_id) - count(inventory_id) - count(quantity) - count(date)
           AS null_cells
FROM purchases
UNION ALL
SELECT 1, 'customers', concat_ws(chr(9), 'id', 'name', 'city'), count(*), count(DISTINCT id),
       3 * count(*) - count(id) - count(name) - count(city)
FROM customers
