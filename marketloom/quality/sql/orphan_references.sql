WITH checked (link, value, is_found) AS (
    SELECT 'raw_orders.customer_id', customer_id, customer_id IN (SELECT #1 FROM raw_customers) FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items.order_id', order_id, order_id IN (SELECT #1 FROM raw_orders) FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments.order_id', order_id, order_id IN (SELECT #1 FROM raw_orders) FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_reviews.order_id', order_id, order_id IN (SELECT #1 FROM raw_orders) FROM raw_order_reviews
    UNION ALL
    SELECT 'raw_order_items.product_id', product_id, product_id IN (SELECT #1 FROM raw_products) FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_items.seller_id', seller_id, seller_id IN (SELECT #1 FROM raw_sellers) FROM raw_order_items
    UNION ALL
    SELECT 'raw_customers.customer_zip_code_prefix', customer_zip_code_prefix,
        customer_zip_code_prefix IN (SELECT #1 FROM raw_geolocation) FROM raw_customers
    UNION ALL
    SELECT 'raw_sellers.seller_zip_code_prefix', seller_zip_code_prefix,
        seller_zip_code_prefix IN (SELECT #1 FROM raw_geolocation) FROM raw_sellers
    UNION ALL
    SELECT 'raw_products.product_category_name', product_category_name,
        product_category_name IN (SELECT #1 FROM raw_category_translation) FROM raw_products
),
links AS (
    SELECT unnest([
        'raw_orders.customer_id', 'raw_order_items.order_id', 'raw_order_payments.order_id',
        'raw_order_reviews.order_id', 'raw_order_items.product_id', 'raw_order_items.seller_id',
        'raw_customers.customer_zip_code_prefix', 'raw_sellers.seller_zip_code_prefix',
        'raw_products.product_category_name'
    ]) AS link
)
SELECT
    links.link, count(checked.link) AS row_count, row_count - count(value) AS null_rows,
    count(value) FILTER (is_found IS NOT TRUE) AS orphan_rows,
    count(DISTINCT value) FILTER (is_found IS NOT TRUE) AS orphan_values
FROM links LEFT JOIN checked ON checked.link = links.link
GROUP BY links.link
