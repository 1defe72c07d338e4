SELECT id, nullif(name, '') AS name, nullif(city, '') AS city FROM customers
