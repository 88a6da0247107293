SELECT
    purchase_month, count(*) AS orders, sum(copies)::BIGINT AS view_rows,
    count(*) FILTER (copies > 1) AS multi_review_orders, sum(gmv)::DECIMAL(20, 2) AS order_gmv,
    sum(repeated_gmv)::DECIMAL(20, 2) AS view_gmv, (view_gmv - order_gmv)::DECIMAL(20, 2) AS overstated_gmv
FROM (
    SELECT order_id, purchase_month, gmv, count(*) AS copies, sum(gmv) AS repeated_gmv FROM delivered_rows GROUP BY ALL
)
GROUP BY purchase_month
