SELECT
    order_id, customer_unique_id, row_number() OVER history AS order_no, lead(order_id) OVER history AS next_order_id,
    (lead(purchase_date) OVER history - purchase_date)::INT AS days_to_next
FROM purchases
WINDOW history AS (PARTITION BY customer_unique_id ORDER BY purchase_ts, order_id)
