WITH delayed AS (
    SELECT id, date, (('0x' || left(md5('42:delay_days:' || id), 15))::BIGINT % 14)::INT AS delay_days,
           CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001'
                THEN try_cast(date AS DATE) END AS day
    FROM purchases
)
SELECT id, date, delay_days,
       CASE WHEN day + delay_days <= DATE '9999-12-31' THEN (day + delay_days)::VARCHAR END AS delivery_date
FROM delayed
