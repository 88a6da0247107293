SELECT purchase_month AS sales_month, sum(gmv)::DECIMAL(20, 2) AS revenue
FROM delivered_rows
WHERE year(purchase_ts) >= 2017
GROUP BY ALL
ORDER BY sales_month DESC
