SELECT
    order_id, gmv, total_freight,
    coalesce(paid, 0)::DECIMAL(20, 2) AS total_paid,
    coalesce(payments, 0) AS payment_count,
    (total_paid - gmv - total_freight)::DECIMAL(20, 2) AS variance
FROM order_details
LEFT JOIN (
    SELECT order_id, sum(payment_value) AS paid, count(*) AS payments FROM raw_order_payments GROUP BY ALL
) USING (order_id)
