WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props)
                   THEN CASE WHEN json_type(props) = 'OBJECT' THEN props::JSON END END AS doc
    FROM events
)
SELECT event_id, user_id, event_type,
       CASE WHEN json_type(doc, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> '$.k' AS BIGINT) END AS k,
       CASE WHEN props IS NULL
            THEN 'missing' WHEN doc IS NULL THEN 'malformed' ELSE 'parsed' END AS props_state
FROM parsed
