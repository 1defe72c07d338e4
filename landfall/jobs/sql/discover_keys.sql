-- In grouping(), a bit is 0 for a column that is in the set, and the first column has the highest bit.
WITH combinations AS (
    SELECT 'purchases' AS table_name, ['id', 'customer_id', 'inventory_id', 'quantity', 'date'] AS names,
           grouping(id, customer_id, inventory_id, quantity, date) AS left_out
    FROM purchases GROUP BY CUBE (id, customer_id, inventory_id, quantity, date) HAVING count(*) > 0
    UNION ALL
    SELECT 'customers', ['id', 'name', 'city'], grouping(id, name, city)
    FROM customers GROUP BY CUBE (id, name, city) HAVING count(*) > 0
),
sets AS (
    SELECT table_name,
           [name FOR name, place IN names IF (left_out >> (len(names) - place)) & 1 = 0] AS members,
           n AS distinct_values,
           max(n) OVER (PARTITION BY table_name) AS distinct_rows
    FROM (SELECT *, count(*) AS n FROM combinations GROUP BY ALL)
),
near_keys AS (SELECT * FROM sets WHERE len(members) > 0 AND 100 * distinct_values >= 99 * distinct_rows)
SELECT table_name, array_to_string(members, ',') AS key_columns, distinct_values, distinct_rows
FROM near_keys AS larger
WHERE NOT EXISTS (
    FROM near_keys AS smaller
    WHERE smaller.table_name = larger.table_name
      AND smaller.members <> larger.members
      AND list_has_all(larger.members, smaller.members)
)
