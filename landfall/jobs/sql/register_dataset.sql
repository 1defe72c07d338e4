WITH counted AS (
    SELECT 'purchases' AS table_name, (SELECT list(column_name) FROM (DESCRIBE purchases)) AS names,
           (SELECT count(*) FROM purchases) AS row_count, [*COLUMNS(*)] AS filled
    FROM (SELECT count(COLUMNS(*)) FROM purchases)
    UNION ALL
    SELECT 'customers' AS table_name, (SELECT list(column_name) FROM (DESCRIBE customers)) AS names,
           (SELECT count(*) FROM customers) AS row_count, [*COLUMNS(*)] AS filled
    FROM (SELECT count(COLUMNS(*)) FROM customers)
    UNION ALL
    SELECT 'inventory' AS table_name, (SELECT list(column_name) FROM (DESCRIBE inventory)) AS names,
           (SELECT count(*) FROM inventory) AS row_count, [*COLUMNS(*)] AS filled
    FROM (SELECT count(COLUMNS(*)) FROM inventory)
)
SELECT table_name, (generate_subscripts(names, 1) - 1)::INT AS column_no, unnest(names) AS column_name,
       'agent_0195a3c47e00b7e2905c1d64f83a2e71_' || table_name AS label,
       row_count, row_count - unnest(filled) AS null_count
FROM counted
