SELECT
    o.*, gmv AS total_order_value, total_freight, items_count,
    lead_days AS actual_lead_time_days, gap_days AS delivery_gap_days,
    is_delivered, is_canceled, is_late AS is_late_delivery,
    customer_city, customer_state, customer_zip_code_prefix AS customer_zip
FROM raw_orders o JOIN order_details USING (order_id)
