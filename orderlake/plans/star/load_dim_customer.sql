SELECT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       effective_date, expiration_date, is_current
FROM loaded_versions JOIN stg_customers USING (load_seq)
WHERE table_name = 'dim_customer'
