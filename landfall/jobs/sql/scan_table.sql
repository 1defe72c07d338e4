SELECT id, title, note, price, weight, active, added_on, updated_at, tags, box FROM inventory
