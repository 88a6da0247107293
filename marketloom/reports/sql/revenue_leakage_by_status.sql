SELECT
    order_status, count(*) AS orders, sum(d.gmv)::DECIMAL(20, 2) AS gmv,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS paid,
    sum(d.gmv) / (SELECT nullif(sum(everything.gmv), 0) FROM order_details everything) AS share_of_gmv
FROM order_details d
LEFT JOIN (SELECT order_id, sum(payment_value) AS amount FROM raw_order_payments GROUP BY ALL) USING (order_id)
WHERE is_delivered = 0
GROUP BY order_status
