WITH marked AS (
    SELECT date, 'source' AS side FROM purchases
    UNION ALL SELECT date, 'landed' FROM landed_purchases
    UNION ALL SELECT date, 'missing' FROM (FROM purchases EXCEPT ALL FROM landed_purchases)
    UNION ALL SELECT date, 'unexpected' FROM (FROM landed_purchases EXCEPT ALL FROM purchases)
),
dated AS (
    SELECT side, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                      THEN try_cast(date AS DATE) END AS real_day
    FROM marked
)
SELECT coalesce(real_day::VARCHAR, 'unknown') AS day,
       CASE WHEN NOT bool_or(side IN ('missing', 'unexpected')) THEN 'kept'
            WHEN NOT bool_or(side = 'landed') THEN 'added'
            WHEN NOT bool_or(side = 'source') THEN 'removed'
            ELSE 'replaced' END AS action,
       count(*) FILTER (side = 'landed') AS rows_before,
       count(*) FILTER (side = 'source') AS rows_after
FROM dated
GROUP BY real_day
