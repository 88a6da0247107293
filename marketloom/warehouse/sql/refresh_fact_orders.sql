SELECT
    order_id, order_status,
    coalesce(price, 0)::DECIMAL(20, 2) AS total_order_value,
    if(order_delivered_customer_date >= order_purchase_timestamp,
        order_delivered_customer_date::DATE - order_purchase_timestamp::DATE, NULL)::INT AS actual_lead_time_days,
    ((order_status = 'delivered') IS TRUE)::INT AS is_delivered,
    ((order_status IN ('canceled', 'unavailable')) IS TRUE)::INT AS is_canceled,
    ((order_delivered_customer_date > order_estimated_delivery_date) IS TRUE)::INT AS is_late_delivery,
    customer_state,
    CASE WHEN update_id IS NULL THEN 'untouched' WHEN order_id IN (SELECT order_id FROM raw_orders) THEN 'updated'
        ELSE 'inserted' END AS origin
FROM current_orders
LEFT JOIN raw_customers USING (customer_id)
LEFT JOIN item_totals USING (order_id)
