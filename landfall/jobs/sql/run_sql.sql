SELECT (SELECT min(city) FROM customers WHERE customers.id = purchases.customer_id) AS city,
       count(*) AS purchase_count, sum(quantity)::BIGINT AS units, count(DISTINCT customer_id) AS buyers
FROM purchases
WHERE quantity >= 1
GROUP BY 1
