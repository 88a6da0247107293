WITH segments AS (
    SELECT coalesce(seller_segment, 'Normal') AS seller_segment, count(*) AS sellers,
        coalesce(sum(revenue), 0)::DECIMAL(20, 2) AS revenue
    FROM raw_sellers LEFT JOIN seller_segments USING (seller_id) LEFT JOIN seller_revenues USING (seller_id)
    GROUP BY 1
)
SELECT *, revenue / nullif(sum(revenue) OVER (), 0) AS share_of_revenue FROM segments ORDER BY seller_segment
