WITH delivered AS (
    SELECT *, row_no = max(row_no) OVER (PARTITION BY run_id, id) AS is_last
    FROM (SELECT DISTINCT * FROM customer_loads)
),
judged AS (
    SELECT run_id,
           CASE WHEN id IS NULL THEN 'null_key'
                WHEN NOT is_last THEN 'superseded'
                WHEN row_number() OVER by_run = 1 THEN 'inserted'
                WHEN name IS NOT DISTINCT FROM lag(name) OVER by_run
                     AND city IS NOT DISTINCT FROM lag(city) OVER by_run THEN 'unchanged'
                ELSE 'updated' END AS effect
    FROM delivered
    WINDOW by_run AS (PARTITION BY id, is_last ORDER BY run_id)
)
SELECT run_id, count(*) AS delivered_rows,
       count(*) FILTER (effect = 'null_key') AS null_key_rows,
       count(*) FILTER (effect = 'superseded') AS superseded_rows,
       count(*) FILTER (effect = 'inserted') AS inserted_rows,
       count(*) FILTER (effect = 'unchanged') AS unchanged_rows,
       count(*) FILTER (effect = 'updated') AS updated_rows
FROM judged
GROUP BY run_id
