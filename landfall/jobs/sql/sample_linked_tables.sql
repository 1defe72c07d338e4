WITH listed AS (SELECT id AS customer_id, count(*) AS n FROM customers GROUP BY id),
bought AS (SELECT customer_id, count(*) AS n, sum(quantity) AS units FROM purchases GROUP BY customer_id)
SELECT customer_id, coalesce(listed.n, 0) AS customer_rows, coalesce(bought.n, 0) AS purchase_rows,
       coalesce(units, 0)::BIGINT AS units
FROM listed FULL JOIN bought USING (customer_id)
WHERE ('0x' || left(md5('42:sample:' || customer_id), 15))::BIGINT % 10 = 0
