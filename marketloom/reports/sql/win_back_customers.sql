SELECT
    customer_unique_id, order_id, customer_state, category_name, gmv,
    (max(purchase_date) OVER () - purchase_date)::INT AS days_since_purchase
FROM order_details
QUALIFY count(customer_unique_id) OVER (PARTITION BY customer_unique_id) = 1 AND is_delivered = 1
