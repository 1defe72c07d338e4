SELECT *,
       CASE WHEN id IS NULL THEN 'null_key'
            WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'conflict'
            ELSE 'published' END AS outcome
FROM (SELECT *, count(*) AS copies FROM purchases GROUP BY ALL)
