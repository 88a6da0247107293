SELECT order_id, problem, date_diff('microsecond', step, earlier_step) // 1000000 AS seconds_early
FROM (
    SELECT
        order_id,
        unnest(['approved_before_purchase', 'carrier_before_approval', 'delivered_before_carrier',
            'delivered_before_purchase']) AS problem,
        unnest([approved_ts, carrier_ts, delivered_ts, delivered_ts]) AS step,
        unnest([purchase_ts, approved_ts, carrier_ts, purchase_ts]) AS earlier_step
    FROM order_details
)
WHERE step < earlier_step
UNION ALL
SELECT order_id, 'no_purchase_time', NULL FROM order_details WHERE purchase_ts IS NULL
UNION ALL
SELECT order_id, 'delivered_without_time', NULL FROM delivered_orders WHERE delivered_ts IS NULL
UNION ALL
SELECT order_id, 'time_without_delivered', NULL FROM order_details WHERE delivered_ts IS NOT NULL AND is_delivered = 0
