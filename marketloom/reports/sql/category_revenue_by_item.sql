SELECT *, freight / nullif(revenue, 0) AS freight_ratio
FROM (
    SELECT
        category_name, count(*) AS units, count(DISTINCT order_id) AS orders,
        coalesce(sum(price), 0)::DECIMAL(20, 2) AS revenue, coalesce(sum(freight_value), 0)::DECIMAL(20, 2) AS freight
    FROM raw_order_items SEMI JOIN delivered_orders USING (order_id) LEFT JOIN named_products USING (product_id)
    GROUP BY ALL
)
