SELECT
    seller_id, seller_state, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue, late_rate, rating,
    coalesce(seller_segment, 'Normal') AS seller_segment
FROM raw_sellers
LEFT JOIN seller_segments USING (seller_id)
LEFT JOIN seller_revenues USING (seller_id)
LEFT JOIN (
    SELECT seller_id, avg(is_late) AS late_rate
    FROM (SELECT DISTINCT seller_id, order_id FROM raw_order_items) JOIN delivered_orders USING (order_id)
    GROUP BY ALL
) USING (seller_id)
