SELECT resource, date_trunc('hour', emitted_at) AS hour_start, sum(n)::BIGINT AS delivered_rows,
       count(*) AS record_count, coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes
FROM (SELECT *, count(*) AS n FROM raw_records GROUP BY ALL)
WHERE emitted_at IS NOT NULL
GROUP BY ALL
