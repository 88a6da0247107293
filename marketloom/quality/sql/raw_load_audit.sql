SELECT *, if(row_count > 0, 'OK', 'EMPTY - CHECK IMPORT') AS status
FROM (VALUES
    ('raw_customers', (SELECT count(*) FROM raw_customers)),
    ('raw_geolocation', (SELECT count(*) FROM raw_geolocation)),
    ('raw_sellers', (SELECT count(*) FROM raw_sellers)),
    ('raw_products', (SELECT count(*) FROM raw_products)),
    ('raw_orders', (SELECT count(*) FROM raw_orders)),
    ('raw_order_items', (SELECT count(*) FROM raw_order_items)),
    ('raw_order_payments', (SELECT count(*) FROM raw_order_payments)),
    ('raw_order_reviews', (SELECT count(*) FROM raw_order_reviews)),
    ('raw_category_translation', (SELECT count(*) FROM raw_category_translation))
) t(table_name, row_count)
ORDER BY row_count DESC, table_name
