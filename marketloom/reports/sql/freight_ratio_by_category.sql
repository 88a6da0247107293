SELECT category_name, (avg(total_freight / gmv) * 100)::DECIMAL(28, 9)::DECIMAL(18, 1) AS avg_freight_pct_of_price
FROM delivered_rows
WHERE gmv > 0
GROUP BY ALL
HAVING count(*) > 500
ORDER BY avg_freight_pct_of_price DESC, category_name
LIMIT 10
