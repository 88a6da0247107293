WITH months AS (
    SELECT date_trunc('month', purchase_ts) AS first_day, sum(gmv)::DECIMAL(20, 2) AS revenue
    FROM delivered_rows
    WHERE year(purchase_ts) >= 2017
    GROUP BY ALL
)
SELECT
    strftime(m.first_day, '%Y-%m') AS sales_month, m.revenue, m.revenue / nullif(earlier.revenue, 0) AS growth_factor,
    m.revenue / (SELECT nullif(arg_min(revenue, first_day), 0) FROM months) AS multiple_of_first
FROM months m LEFT JOIN months earlier ON earlier.first_day + INTERVAL 1 MONTH = m.first_day
