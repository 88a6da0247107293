WITH levels(step, measure, revenue) AS (
    SELECT 1, 'all_items', sum(price) FROM raw_order_items
    UNION ALL SELECT 2, 'known_orders', sum(gmv) FROM order_details
    UNION ALL SELECT 3, 'delivered_orders', sum(gmv) FROM delivered_orders
    UNION ALL SELECT 4, 'delivered_view_rows', sum(gmv) FROM delivered_rows
)
SELECT step, measure, total AS revenue, (total - lag(total) OVER (ORDER BY step))::DECIMAL(20, 2) AS change
FROM (SELECT step, measure, coalesce(revenue, 0)::DECIMAL(20, 2) AS total FROM levels)
ORDER BY step
