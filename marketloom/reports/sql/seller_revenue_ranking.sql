SELECT
    seller_id, revenue, row_number() OVER richest_first AS position, (ntile(10) OVER richest_first)::INT AS decile,
    sum(revenue) OVER richest_first / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM seller_revenues
WINDOW richest_first AS (ORDER BY revenue DESC NULLS LAST, seller_id)
