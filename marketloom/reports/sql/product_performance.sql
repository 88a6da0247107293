SELECT *, rank() OVER (PARTITION BY category_name ORDER BY revenue DESC) AS category_rank
FROM (
    SELECT
        product_id, category_name, coalesce(sum(units), 0)::BIGINT AS units, count(order_id) AS orders,
        coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue,
        coalesce(sum(freight), 0)::DOUBLE / nullif(sum(price), 0)::DOUBLE AS freight_ratio,
        max(purchase_date) AS last_sold, avg(review_score) AS rating
    FROM named_products
    LEFT JOIN (
        SELECT product_id, order_id, purchase_date,
            count(*) AS units, sum(price) AS price, sum(freight_value) AS freight
        FROM raw_order_items JOIN delivered_orders USING (order_id)
        GROUP BY ALL
    ) USING (product_id)
    LEFT JOIN latest_reviews USING (order_id)
    GROUP BY ALL
)
