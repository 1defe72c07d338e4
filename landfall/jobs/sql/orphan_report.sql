SELECT 'customer_id' AS column_name, customer_id AS missing_id, count(*) AS row_count,
       min(id) AS first_purchase_id
FROM purchases
WHERE customer_id IS NOT NULL AND NOT EXISTS (FROM customers WHERE customers.id = customer_id)
GROUP BY customer_id
UNION ALL
SELECT 'inventory_id', inventory_id, count(*), min(id)
FROM purchases
WHERE inventory_id IS NOT NULL AND NOT EXISTS (FROM inventory WHERE inventory.id = inventory_id)
GROUP BY inventory_id
