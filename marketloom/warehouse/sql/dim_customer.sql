SELECT * EXCLUDE (customer_zip_code_prefix), customer_zip_code_prefix FROM raw_customers
