WITH received AS (
    SELECT *, CASE WHEN json_valid(payload)
                   THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS doc
    FROM (SELECT DISTINCT * FROM raw_records)
),
judged AS (
    SELECT received.*, doc IS NOT NULL AND declared.resource IS NOT NULL AS loaded
    FROM received
    LEFT JOIN source_resources AS declared
        ON declared.resource = received.resource AND regexp_full_match(declared.resource, '[a-z_][a-z0-9_]*')
),
fields AS (
    SELECT resource, count(DISTINCT name) AS n
    FROM (SELECT resource, unnest(json_keys(doc)) AS name FROM judged WHERE loaded)
    GROUP BY resource
)
SELECT resource, n IS NOT NULL AS published, count(*) FILTER (loaded) AS loaded_rows,
       count(*) FILTER (NOT loaded) AS rejected_rows, coalesce(n, 0)::INT AS field_count
FROM judged LEFT JOIN fields USING (resource)
GROUP BY resource, n
