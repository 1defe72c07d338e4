SELECT true AS is_header, concat_ws(chr(9), 'id', 'name', 'city') AS line
UNION ALL
SELECT false, concat(id, chr(9), name, chr(9), city) FROM customers
