SELECT id, customer_id, inventory_id, quantity, date,
       count(*) FILTER (in_source) AS source_copies,
       count(*) FILTER (NOT in_source) AS landed_copies,
       CASE WHEN source_copies > landed_copies THEN 'missing' ELSE 'unexpected' END AS problem
FROM (SELECT *, true AS in_source FROM purchases UNION ALL SELECT *, false FROM landed_purchases)
GROUP BY id, customer_id, inventory_id, quantity, date
HAVING source_copies <> landed_copies
