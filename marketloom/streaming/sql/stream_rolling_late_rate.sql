SELECT
    changed_at::DATE - days_back AS period_start, count(*) AS deliveries,
    count(*) FILTER (order_delivered_customer_date > order_estimated_delivery_date) AS late_deliveries,
    late_deliveries / deliveries AS late_rate
FROM (SELECT DISTINCT *, unnest(range(7))::INT AS days_back FROM order_updates WHERE order_status = 'delivered')
GROUP BY period_start
