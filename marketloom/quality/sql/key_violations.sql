SELECT *
FROM (
    SELECT
        *, count(*) AS row_count,
        if(key_value IS NULL OR (table_name = 'raw_order_items' AND item_no IS NULL), 'null', 'repeated') AS problem
    FROM (
        SELECT 'raw_order_items' AS table_name, order_id AS key_value, order_item_id AS item_no FROM raw_order_items
        UNION ALL SELECT 'raw_customers', customer_id, NULL FROM raw_customers
        UNION ALL SELECT 'raw_sellers', seller_id, NULL FROM raw_sellers
        UNION ALL SELECT 'raw_products', product_id, NULL FROM raw_products
        UNION ALL SELECT 'raw_orders', order_id, NULL FROM raw_orders
        UNION ALL SELECT 'raw_order_reviews', review_id, NULL FROM raw_order_reviews
        UNION ALL SELECT 'raw_category_translation', product_category_name, NULL FROM raw_category_translation
    )
    GROUP BY ALL
)
WHERE problem = 'null' OR row_count > 1
