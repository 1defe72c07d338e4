SELECT id, count(*) FILTER (missing) AS missing_rows, count(*) FILTER (NOT missing) AS unexpected_rows
FROM (
    SELECT id, true AS missing FROM (FROM inventory EXCEPT ALL FROM landed_inventory)
    UNION ALL
    SELECT id, false FROM (FROM landed_inventory EXCEPT ALL FROM inventory)
)
GROUP BY id
