WITH delivered AS (
    SELECT * FROM customer_loads
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, row_no DESC) = 1
),
stored AS (
    SELECT * FROM customers
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY name NULLS LAST, city NULLS LAST) = 1
)
SELECT id, name, city, run_id,
       CASE WHEN id IN (SELECT id FROM stored) THEN 'updated' ELSE 'inserted' END AS action
FROM delivered
UNION ALL
SELECT id, name, city, NULL, 'kept' FROM stored WHERE id NOT IN (SELECT id FROM delivered)
