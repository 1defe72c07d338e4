SELECT row_number() OVER (
           ORDER BY id DESC NULLS LAST, customer_id NULLS LAST, inventory_id NULLS LAST, quantity NULLS LAST,
                    date NULLS LAST
       )::INT AS row_no,
       *
FROM purchases
QUALIFY row_no <= 10
