-- Only the item fact can have faulty keys: the other tables are built per key or from a keyed raw table.
SELECT table_name, row_count, bad_key_rows::BIGINT AS bad_key_rows
FROM (VALUES
    ('Geolocation', (SELECT count(*) FROM zip_places), 0),
    ('Products', (SELECT count(*) FROM raw_products), 0),
    ('Reviews', (SELECT count(*) FROM kept_reviews), 0),
    ('Customers', (SELECT count(*) FROM raw_customers), 0),
    ('Sellers', (SELECT count(*) FROM raw_sellers), 0),
    ('Fact_Orders', (SELECT count(*) FROM raw_orders), 0),
    ('Fact_Items', (SELECT count(*) FROM raw_order_items), (
        SELECT count(*) FROM (
            SELECT * FROM raw_order_items
            QUALIFY count(*) OVER (PARTITION BY order_id, order_item_id) > 1
                OR order_id IS NULL OR order_item_id IS NULL
        )
    ))
) t(table_name, row_count, bad_key_rows)
