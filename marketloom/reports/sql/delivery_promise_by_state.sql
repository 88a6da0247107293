SELECT
    customer_state, orders,
    days[(orders * 50 + 99) // 100] AS p50_days,
    days[(orders * 90 + 99) // 100] AS p90_days,
    days[(orders * 95 + 99) // 100] AS p95_days,
    avg_promised_days
FROM (
    SELECT
        customer_state, count(*) AS orders, list(lead_days ORDER BY lead_days) AS days,
        avg(estimated_ts::DATE - purchase_date) AS avg_promised_days
    FROM delivered_orders
    WHERE lead_days IS NOT NULL
    GROUP BY ALL
)
