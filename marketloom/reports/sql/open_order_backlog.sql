SELECT
    backlog_date, customer_state, count(*) AS open_orders,
    count(*) FILTER (estimated_ts::DATE < backlog_date) AS overdue_orders
FROM (
    SELECT *, unnest(generate_series(purchase_date, least(delivered_ts::DATE - 1, today), INTERVAL 1 DAY))::DATE
        AS backlog_date
    FROM (SELECT *, max(purchase_date) OVER () AS today FROM order_details)
    WHERE is_canceled = 0 AND NOT (is_delivered = 1 AND delivered_ts IS NULL)
)
GROUP BY ALL
