SELECT id, CASE WHEN id IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       sum(n)::BIGINT AS row_count, count(*) > 1 AS conflicting
FROM (SELECT *, count(*) AS n FROM purchases GROUP BY ALL)
GROUP BY id
HAVING id IS NULL OR sum(n) > 1
