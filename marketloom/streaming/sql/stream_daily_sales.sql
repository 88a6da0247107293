SELECT
    purchase_date AS sales_date, customer_state, count(*) AS orders, sum(is_canceled)::BIGINT AS canceled_orders,
    sum(gmv)::DECIMAL(20, 2) AS gmv
FROM order_details
WHERE purchase_ts IS NOT NULL
GROUP BY purchase_date, customer_state
