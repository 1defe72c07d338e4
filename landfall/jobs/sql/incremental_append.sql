SELECT DISTINCT record_id, resource, emitted_at, strlen(payload) AS payload_bytes,
       CASE WHEN emitted_at < '2025-03-01' THEN 1 WHEN emitted_at < '2025-05-01' THEN 2 ELSE 3 END AS load_no
FROM raw_records
