WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                   THEN try_cast(date AS DATE) END AS day
    FROM purchases
)
SELECT customer_id, count(*) AS purchase_count, coalesce(sum(quantity), 0)::BIGINT AS units,
       count(DISTINCT inventory_id) AS article_count, min(day) AS first_date, max(day) AS last_date
FROM dated
GROUP BY customer_id
