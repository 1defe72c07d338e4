WITH buyers AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS place
    FROM (SELECT DISTINCT id FROM customers WHERE id IS NOT NULL)
),
articles AS (
    SELECT id, row_number() OVER (ORDER BY id) - 1 AS place
    FROM (SELECT DISTINCT id FROM inventory WHERE id IS NOT NULL)
),
drawn AS (
    SELECT n,
           ('0x' || left(md5('42:customer_id:' || n), 15))::BIGINT
               % (SELECT nullif(count(*), 0) FROM buyers) AS buyer,
           ('0x' || left(md5('42:inventory_id:' || n), 15))::BIGINT
               % (SELECT nullif(count(*), 0) FROM articles) AS article
    FROM (SELECT row_number() OVER () AS n FROM purchases)
)
SELECT n AS id, buyers.id AS customer_id, articles.id AS inventory_id
FROM drawn
LEFT JOIN buyers ON buyers.place = buyer
LEFT JOIN articles ON articles.place = article
