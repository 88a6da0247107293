SELECT
    order_status, count(*) AS orders,
    count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_orders
FROM current_updates
GROUP BY ALL
