WITH drawn AS (
    SELECT id,
           1 + ('0x' || left(md5('42:customer_id:' || id), 15))::BIGINT % 10 AS customer_id,
           1 + ('0x' || left(md5('42:inventory_id:' || id), 15))::BIGINT % 6 AS inventory_id,
           1 + ('0x' || left(md5('42:quantity:' || id), 15))::BIGINT % 5 AS quantity,
           (DATE '2018-10-01' + (('0x' || left(md5('42:date:' || id), 15))::BIGINT % 14)::INT)::VARCHAR AS date
    FROM (SELECT row_number() OVER () AS id FROM purchases)
)
SELECT * FROM drawn
