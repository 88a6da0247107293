SELECT product_id, category_name, product_photos_qty, product_weight_g, COLUMNS('_cm$') FROM named_products
