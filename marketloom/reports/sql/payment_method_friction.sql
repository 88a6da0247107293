SELECT
    payment_type, count(*) AS orders, avg(is_canceled) AS canceled_rate,
    avg((approved_ts IS NULL)::INT) AS unapproved_rate,
    avg(date_diff('hour', purchase_ts, approved_ts)) AS avg_hours_to_approve
FROM (SELECT DISTINCT order_id, payment_type FROM raw_order_payments) JOIN order_details USING (order_id)
GROUP BY ALL
