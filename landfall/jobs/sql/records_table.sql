SELECT CASE WHEN quantity = 1 THEN 'envelope'
            WHEN quantity IN (2, 3) THEN 'box'
            WHEN quantity IN (4, 5) THEN 'crate' END AS packing,
       (CASE quantity WHEN 4 THEN 2 WHEN 5 THEN 2.5 END)::DOUBLE AS surcharge,
       count(*) AS purchase_count
FROM purchases
GROUP BY ALL
