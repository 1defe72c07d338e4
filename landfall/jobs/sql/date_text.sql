SELECT id,
       CASE WHEN year(added_on) BETWEEN 1 AND 9999 THEN added_on::VARCHAR END AS added_on,
       CASE WHEN year(updated_at) BETWEEN 1 AND 9999 THEN updated_at::DATE::VARCHAR END AS updated_on
FROM inventory
