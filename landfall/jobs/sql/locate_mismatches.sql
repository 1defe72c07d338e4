WITH marked AS (
    SELECT id, 'source' AS side FROM purchases
    UNION ALL SELECT id, 'landed' FROM landed_purchases
    UNION ALL SELECT id, 'missing' FROM (FROM purchases EXCEPT ALL FROM landed_purchases)
    UNION ALL SELECT id, 'unexpected' FROM (FROM landed_purchases EXCEPT ALL FROM purchases)
)
SELECT width AS range_width, id // width - (id % width < 0)::INT AS range_no,
       count(*) FILTER (side = 'source') AS source_rows, count(*) FILTER (side = 'landed') AS landed_rows
FROM (SELECT *, unnest([1000000, 10000, 100]::BIGINT[]) AS width FROM marked)
GROUP BY 1, 2
HAVING bool_or(side IN ('missing', 'unexpected'))
