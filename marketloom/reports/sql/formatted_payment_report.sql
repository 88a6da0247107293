WITH methods AS (
    SELECT
        purchase_month, payment_type, (sum(payment_value) * 100)::BIGINT AS cents,
        (count(DISTINCT order_id) * 20000 + all_orders) // (2 * all_orders) AS basis_points
    FROM raw_order_payments
    JOIN (SELECT *, count(*) OVER (PARTITION BY purchase_month) AS all_orders FROM order_details) USING (order_id)
    WHERE purchase_month IS NOT NULL
    GROUP BY purchase_month, payment_type, all_orders
)
SELECT
    purchase_month, payment_type,
    format('{}${:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100) AS total_volume,
    format('{}.{:02d}%', basis_points // 100, basis_points % 100) AS order_share
FROM methods
