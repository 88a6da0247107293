SELECT *, rank() OVER (PARTITION BY customer_state ORDER BY revenue DESC)::INT AS revenue_rank
FROM (
    SELECT customer_state, category_name, count(*) AS orders, sum(gmv)::DECIMAL(20, 2) AS revenue
    FROM delivered_orders
    GROUP BY ALL
)
