WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                   THEN try_cast(date AS DATE) END AS day
    FROM purchases
)
SELECT * EXCLUDE (day), CASE WHEN day + 364 <= DATE '9999-12-31' THEN (day + 364)::VARCHAR END AS replay_date
FROM dated
