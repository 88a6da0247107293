SELECT purchase_month, count(*) AS row_count, count(DISTINCT order_id) AS orders, sum(gmv)::DECIMAL(20, 2) AS gmv
FROM metric_rows
GROUP BY purchase_month
