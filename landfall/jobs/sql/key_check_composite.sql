SELECT l_orderkey, l_linenumber,
       CASE WHEN l_orderkey IS NULL OR l_linenumber IS NULL THEN 'null_key' ELSE 'duplicate' END AS problem,
       count(*) AS row_count
FROM lineitem
GROUP BY l_orderkey, l_linenumber
HAVING problem = 'null_key' OR count(*) > 1
