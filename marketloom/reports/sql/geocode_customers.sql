SELECT
    customer_id, lat, lng, city AS zip_city,
    CASE
        WHEN customer_city IS NULL OR city IS NULL THEN 'unknown'
        WHEN customer_city = city THEN 'exact'
        WHEN strip_accents(lower(trim(customer_city, ' '))) = strip_accents(lower(trim(city, ' '))) THEN 'variant'
        ELSE 'different'
    END AS city_match
FROM raw_customers LEFT JOIN zip_places ON zip_code = customer_zip_code_prefix
