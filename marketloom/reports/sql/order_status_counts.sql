SELECT order_status, count(*) AS order_count FROM raw_orders GROUP BY ALL ORDER BY order_count DESC, order_status
