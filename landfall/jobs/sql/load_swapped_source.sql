SELECT 0 AS position, 'orders' AS table_name, (SELECT count(*) FROM (DESCRIBE orders))::INT AS column_count,
       count(*) AS row_count, coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT AS null_cells
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM orders)
UNION ALL
SELECT 1, 'lineitem', (SELECT count(*) FROM (DESCRIBE lineitem))::INT,
       count(*), coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM lineitem)
UNION ALL
SELECT 2, 'order_archive', (SELECT count(*) FROM (DESCRIBE orders))::INT,
       count(*), coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM orders WHERE false)
UNION ALL
SELECT 3, 'customer', (SELECT count(*) FROM (DESCRIBE customer))::INT,
       count(*), coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM customer)
UNION ALL
SELECT 4, 'part', (SELECT count(*) FROM (DESCRIBE part))::INT,
       count(*), coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM part)
UNION ALL
SELECT 5, 'nation', (SELECT count(*) FROM (DESCRIBE nation))::INT,
       count(*), coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM nation)
UNION ALL
SELECT 6, 'region', (SELECT count(*) FROM (DESCRIBE region))::INT,
       count(*), coalesce(sum(list_sum([*COLUMNS(*)])), 0)::BIGINT
FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM region)
