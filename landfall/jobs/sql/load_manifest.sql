SELECT 0 AS position, 'purchases' AS table_name, count(*) AS row_count,
       'id,customer_id,inventory_id,quantity,date' AS column_names
FROM purchases
UNION ALL
SELECT 1, 'customers', count(*), 'id,name,city' FROM customers
UNION ALL
SELECT 2, 'inventory', count(*), 'id,title,note,price,weight,active,added_on,updated_at,tags,box' FROM inventory
