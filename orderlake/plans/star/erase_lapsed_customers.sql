WITH active AS (
    SELECT customer_id AS active_id FROM stg_orders WHERE purchase_ts >= DATE '2024-07-01'
    UNION
    SELECT customer_id FROM stg_customers WHERE load_date >= DATE '2024-07-01'
),
kept_rows AS (
    SELECT 'stg_customers' AS table_name, load_date AS row_date, load_seq FROM stg_customers
    UNION ALL
    SELECT table_name, effective_date, load_seq FROM loaded_versions
    WHERE table_name = 'dim_customer'
)
SELECT table_name, row_date, customer_id,
       if(active_id IS NULL, NULL, customer_unique_id) AS customer_unique_id,
       if(active_id IS NULL, NULL, customer_zip_code_prefix) AS customer_zip_code_prefix,
       if(active_id IS NULL, NULL, customer_city) AS customer_city,
       customer_state, active_id IS NULL AS is_erased
FROM kept_rows JOIN stg_customers USING (load_seq) LEFT JOIN active ON active_id = customer_id
