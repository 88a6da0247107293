SELECT
    level, date_trunc(nullif(level, 'total'), purchase_ts)::DATE AS period_start, count(*) AS orders,
    count(DISTINCT customer_unique_id) AS buyers, sum(d.gmv)::DECIMAL(20, 2) AS gmv, avg(d.gmv) AS avg_order_value
FROM (SELECT *, unnest(['day', 'month', 'quarter', 'year', 'total']) AS level FROM delivered_orders) d
WHERE purchase_ts IS NOT NULL
GROUP BY ALL
