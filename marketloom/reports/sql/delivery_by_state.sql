SELECT
    customer_state, count(DISTINCT order_id) AS orders, trunc(avg(lead_days))::INT AS avg_days_to_deliver,
    avg(is_late) AS late_rate
FROM delivered_rows
GROUP BY ALL
HAVING count(*) > 100
ORDER BY late_rate DESC, customer_state
LIMIT 5
