WITH marked AS (
    SELECT date, 'source' AS side FROM purchases
    UNION ALL SELECT date, 'landed' FROM landed_purchases
    UNION ALL SELECT date, 'missing' FROM (FROM purchases EXCEPT ALL FROM landed_purchases)
    UNION ALL SELECT date, 'unexpected' FROM (FROM landed_purchases EXCEPT ALL FROM purchases)
)
SELECT date,
       count(*) FILTER (side = 'source') - count(*) FILTER (side = 'missing') AS matched_rows,
       count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'unexpected') AS unexpected_rows
FROM marked
GROUP BY date
