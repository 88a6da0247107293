WITH days AS (
    SELECT sales_date, count(order_id) AS orders, coalesce(sum(gmv), 0)::DECIMAL(20, 2) AS revenue
    FROM (
        SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS sales_date
        FROM delivered_orders
    )
    LEFT JOIN delivered_orders ON purchase_date = sales_date
    GROUP BY ALL
)
SELECT sales_date, orders, revenue, four_weeks / 28 AS baseline, (revenue * 14 > four_weeks) IS TRUE AS is_peak
FROM (
    SELECT *, if(count(*) OVER earlier = 28, sum(revenue) OVER earlier, NULL) AS four_weeks
    FROM days
    WINDOW earlier AS (ORDER BY sales_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
)
