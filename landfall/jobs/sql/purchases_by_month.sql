-- What parquet_sink reports, without the number and size of its files.
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                   THEN try_cast(date AS DATE) END AS day
    FROM purchases
)
SELECT coalesce(left(day::VARCHAR, 7), 'unknown') AS month, count(*) AS row_count,
       min(id) AS min_id, max(id) AS max_id, coalesce(sum(quantity), 0)::BIGINT AS units
FROM dated
GROUP BY month
