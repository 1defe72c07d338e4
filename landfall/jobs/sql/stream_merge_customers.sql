SELECT id, name, city, run_id, row_no, min(run_id) OVER (PARTITION BY id) AS first_run_id
FROM customer_loads
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run_id DESC, row_no DESC) = 1
