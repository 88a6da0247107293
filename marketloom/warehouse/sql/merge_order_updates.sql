SELECT * EXCLUDE (update_id), update_id AS last_update_id FROM current_orders
