WITH earlier AS (SELECT DISTINCT * FROM purchases WHERE id IS NOT NULL),
later AS (SELECT DISTINCT * FROM landed_purchases WHERE id IS NOT NULL),
differing AS (SELECT id FROM (FROM earlier EXCEPT FROM later) UNION SELECT id FROM (FROM later EXCEPT FROM earlier)),
b AS (SELECT id, count(*) AS n, any_value(earlier) AS r FROM earlier GROUP BY id),
a AS (SELECT id, count(*) AS n, any_value(later) AS r FROM later GROUP BY id)
SELECT id,
       CASE WHEN a.n IS NULL THEN 'removed'
            WHEN b.n IS NULL THEN 'added'
            WHEN a.n = 1 AND b.n = 1 THEN 'changed'
            ELSE 'ambiguous' END AS change,
       CASE WHEN a.n = 1 AND b.n = 1 THEN concat_ws(',',
           CASE WHEN a.r.customer_id IS DISTINCT FROM b.r.customer_id THEN 'customer_id' END,
           CASE WHEN a.r.inventory_id IS DISTINCT FROM b.r.inventory_id THEN 'inventory_id' END,
           CASE WHEN a.r.quantity IS DISTINCT FROM b.r.quantity THEN 'quantity' END,
           CASE WHEN a.r.date IS DISTINCT FROM b.r.date THEN 'date' END
       ) END AS changed_columns
FROM differing LEFT JOIN b USING (id) LEFT JOIN a USING (id)
