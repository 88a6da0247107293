SELECT
    payment_type, sum(payment_value)::DECIMAL(20, 2) AS total_volume,
    count(DISTINCT order_id) / (SELECT nullif(count(*), 0) FROM raw_orders) AS order_share
FROM raw_order_payments
GROUP BY payment_type
ORDER BY total_volume DESC NULLS LAST, payment_type
