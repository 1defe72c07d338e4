SELECT run_name, date, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT customer_id) AS buyers
FROM (SELECT 'first' AS run_name, * FROM purchases UNION ALL SELECT 'second', * FROM landed_purchases)
GROUP BY run_name, date
