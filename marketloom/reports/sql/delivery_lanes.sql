SELECT
    seller_state, customer_state, count(*) AS orders, coalesce(sum(order_freight), 0)::DECIMAL(20, 2) AS freight,
    avg(lead_days) AS avg_lead_days, avg(is_late) AS late_rate
FROM (
    SELECT order_id, seller_state, customer_state, lead_days, is_late, sum(freight_value) AS order_freight
    FROM raw_order_items JOIN delivered_orders USING (order_id) LEFT JOIN raw_sellers USING (seller_id)
    GROUP BY ALL
)
GROUP BY ALL
