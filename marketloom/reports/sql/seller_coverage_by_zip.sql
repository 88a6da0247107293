WITH demand AS (
    SELECT z.*, count(*) AS customers
    FROM raw_customers JOIN zip_radians z ON zip_code = customer_zip_code_prefix
    GROUP BY ALL
),
supply AS (
    SELECT list(z) AS sellers FROM raw_sellers JOIN zip_radians z ON zip_code = seller_zip_code_prefix
),
distances AS (
    SELECT zip_code, customers, list_sort([
        {
            km: 2 * 6371 * asin(sqrt(sin((lat - s.lat) / 2) ^ 2 + cos(lat) * cos(s.lat) * sin((lng - s.lng) / 2) ^ 2)),
            zip: s.zip_code
        }
        FOR s IN sellers
    ]) AS nearest_first
    FROM (SELECT *, (SELECT sellers FROM supply) AS sellers FROM demand)
)
SELECT
    zip_code, customers, nearest_first[1].zip AS nearest_seller_zip, nearest_first[1].km AS distance_km,
    coalesce(len([s FOR s IN nearest_first IF s.km <= 100]), 0) AS sellers_within_100km
FROM distances
