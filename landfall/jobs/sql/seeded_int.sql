SELECT 1 + ('0x' || left(md5('42:trial_group:' || customer_id), 15))::BIGINT % 10 AS trial_group,
       count(DISTINCT customer_id) AS buyers,
       count(*) AS purchase_count
FROM purchases
GROUP BY ALL
