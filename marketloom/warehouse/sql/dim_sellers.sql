SELECT * EXCLUDE (seller_zip_code_prefix), seller_zip_code_prefix FROM raw_sellers
