SELECT inventory_id, count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS units
FROM purchases
WHERE regexp_full_match(date, '2025-03-\d{2}') AND try_cast(date AS DATE) IS NOT NULL
GROUP BY inventory_id
