WITH entries AS (SELECT DISTINCT * FROM load_manifests),
daily AS (
    SELECT table_name, published_at::DATE AS day, count(*) AS dataset_count,
           count(*) FILTER (row_count = 0) AS empty_count,
           coalesce(sum(row_count), 0)::BIGINT AS total_rows, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes
    FROM entries
    GROUP BY ALL
)
SELECT *, sum(total_bytes) OVER (PARTITION BY table_name ORDER BY day NULLS LAST)::BIGINT AS stored_bytes
FROM daily
