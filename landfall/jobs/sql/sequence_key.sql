SELECT row_number() OVER (
           ORDER BY date NULLS LAST, id NULLS LAST, customer_id NULLS LAST, inventory_id NULLS LAST,
                    quantity NULLS LAST
       ) AS row_key,
       *
FROM purchases
