SELECT
    decile::INT AS decile, sum(revenue)::DECIMAL(20, 2) AS total_revenue,
    sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS share_of_total
FROM (SELECT revenue, ntile(10) OVER (ORDER BY revenue DESC NULLS LAST) AS decile FROM seller_revenues)
GROUP BY decile
ORDER BY decile
