WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records)
),
key_parts AS (
    SELECT record_id, cell.key AS name,
           CASE WHEN cell.type = 'VARCHAR' THEN 'string ' || (cell.value ->> '$')
                ELSE regexp_replace(cell.value::VARCHAR, '\.0$', '') END AS part
    FROM received JOIN source_resources USING (resource), json_each(doc) AS cell
    WHERE list_contains(primary_key, cell.key) AND cell.type <> 'NULL'
),
keyed AS (
    SELECT resource, list(part ORDER BY name) AS key_value, count(part) AS parts
    FROM received LEFT JOIN key_parts USING (record_id)
    WHERE doc IS NOT NULL
    GROUP BY resource, record_id
),
declared AS (SELECT resource, coalesce(list_unique(primary_key), 0) AS needed FROM source_resources)
SELECT resource,
       coalesce(sum(n), 0)::BIGINT AS record_count,
       coalesce(sum(n) FILTER (parts < needed), 0)::BIGINT AS null_key_records,
       count(*) FILTER (needed > 0 AND parts = needed AND n > 1) AS duplicate_keys,
       coalesce(sum(n - 1) FILTER (needed > 0 AND parts = needed), 0)::BIGINT AS surplus_records
FROM declared LEFT JOIN (SELECT *, count(*) AS n FROM keyed GROUP BY ALL) USING (resource)
GROUP BY resource
