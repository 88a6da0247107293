WITH RECURSIVE links AS (
    SELECT * FROM product_pairs WHERE shared_orders >= 2
),
reached AS (
    SELECT product_id, product_id AS origin FROM links
    UNION
    SELECT partner_id, origin FROM reached JOIN links USING (product_id) WHERE origin < partner_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
