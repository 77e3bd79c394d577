WITH daily AS (
    SELECT *, [coalesce(customer_city, ''), coalesce(customer_state, '')] AS tracked
    FROM stg_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, load_date ORDER BY load_seq DESC) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY load_date)
)
SELECT customer_id, (row_number() OVER by_date)::INT AS version_no,
       customer_unique_id, customer_zip_code_prefix, customer_city, customer_state,
       load_date AS effective_date,
       coalesce(lead(load_date) OVER by_date - 1, DATE '9999-12-31') AS expiration_date,
       lead(load_date) OVER by_date IS NULL AS is_current
FROM starts
WINDOW by_date AS (PARTITION BY customer_id ORDER BY load_date)
