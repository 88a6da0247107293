SELECT
    order_id, order_delivered_carrier_date AS carrier_ts, order_estimated_delivery_date AS estimated_ts,
    (clock::DATE - estimated_ts::DATE)::INT AS days_overdue
FROM (SELECT *, (SELECT max(changed_at) FROM order_updates) AS clock FROM current_updates)
WHERE order_status = 'shipped' AND estimated_ts < clock
