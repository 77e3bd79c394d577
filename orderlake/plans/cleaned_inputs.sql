WITH
-- Staging: amounts in cents, the first row per business key, and the last row per id.
priced_items AS (
    SELECT *,
           try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price_amount,
           try_cast(freight_value::VARCHAR AS DECIMAL(18, 2)) AS freight_amount
    FROM stg_items
),
priced_payments AS (
    SELECT *, try_cast(payment_value::VARCHAR AS DECIMAL(18, 2)) AS paid_amount FROM stg_payments
),
measured_orders AS (
    SELECT *,
           purchase_ts::DATE AS purchase_date,
           date_trunc('month', purchase_ts)::DATE AS purchase_month,
           (delivered_ts::DATE - purchase_ts::DATE)::INT AS delivery_days,
           (delivered_ts::DATE - estimated_ts::DATE)::INT AS delivery_delay_days
    FROM stg_orders
),
latest_customers AS (
    SELECT * FROM stg_customers WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY load_seq DESC) = 1
),
latest_products AS (
    SELECT * FROM stg_products WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY load_seq DESC) = 1
),
first_orders AS (
    SELECT o.*,
           coalesce(nullif(customer_state, ''), 'unknown') AS state,
           nullif(customer_unique_id, '') AS person
    FROM measured_orders o LEFT JOIN latest_customers USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingested_at) = 1
),
first_items AS (
    SELECT i.*, coalesce(nullif(product_category_name, ''), 'unknown') AS category, product_weight_g
    FROM priced_items i LEFT JOIN latest_products USING (product_id)
    QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY ingested_at) = 1
),
first_payments AS (
    SELECT * FROM priced_payments
    QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY ingested_at) = 1
),
sold_items AS (
    SELECT i.*, o.* EXCLUDE (order_id, ingested_at)
    FROM first_items i JOIN first_orders o USING (order_id)
),
basket_members AS (SELECT DISTINCT order_id, product_id FROM stg_items WHERE product_id <> ''),

-- The scheduled loads, and the dimension versions that they insert: an id is inserted by the
-- first load that sees it, and again by every load that sees it with differing tracked values.
loads (run_date, sees_before) AS (
    VALUES (DATE '2024-05-01', DATE '2024-05-01'),
           (DATE '2024-09-01', DATE '2024-09-01'),
           (DATE '2025-05-01', DATE 'infinity')
),
tracked_rows AS (
    SELECT 'dim_customer' AS table_name, customer_id AS id, load_seq, load_date,
           [coalesce(customer_city, ''), coalesce(customer_state, '')] AS tracked
    FROM stg_customers
    UNION ALL
    SELECT 'dim_product', product_id, load_seq, load_date, [coalesce(product_category_name, '')]
    FROM stg_products
),
inserting_loads AS (
    SELECT table_name, id, run_date, sees_before
    FROM tracked_rows JOIN loads ON load_date < sees_before
    GROUP BY table_name, id, run_date, sees_before
    QUALIFY count(DISTINCT tracked) > 1
        OR run_date = min(run_date) OVER (PARTITION BY table_name, id)
),
loaded_versions AS (
    SELECT table_name, id, load_seq,
           run_date AS effective_date,
           coalesce(next_run - 1, DATE '9999-12-31') AS expiration_date,
           next_run IS NULL AS is_current
    FROM (
        SELECT *, lead(run_date) OVER (PARTITION BY table_name, id ORDER BY run_date) AS next_run
        FROM inserting_loads
    ) JOIN tracked_rows USING (table_name, id)
    WHERE load_date < sees_before
),

-- The bus and the archive: envelopes, their typed values, the verdict on each, and first arrivals.
all_objects AS (
    SELECT is_archived, sequence_number, arrival_ts, partition_key, octet_length(data) AS n_bytes,
           decode(data) AS payload,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{')
                THEN payload END AS doc
    FROM (SELECT false AS is_archived, * FROM bus_records
          UNION ALL SELECT true, line_id, NULL, NULL, encode(json_str) FROM raw_archive)
),
all_typed AS (
    SELECT *,
           doc ->> 'event_type' AS event_type,
           doc ->> 'order_id' AS order_id,
           doc ->> 'customer_id' AS customer_id,
           doc ->> 'product_id' AS product_id,
           doc ->> 'seller_id' AS seller_id,
           lower(trim(doc ->> 'order_status', ' ')) AS order_status,
           try_cast(doc ->> '$.data.order_purchase_timestamp' AS TIMESTAMP) AS purchase_ts,
           try_cast(doc ->> '$.data.order_approved_at' AS TIMESTAMP) AS approved_ts,
           try_cast(doc ->> '$.data.order_delivered_carrier_at' AS TIMESTAMP) AS carrier_ts,
           try_cast(doc ->> '$.data.order_delivered_customer_date' AS TIMESTAMP) AS delivered_ts,
           try_cast(doc ->> '$.data.order_estimated_delivery_date' AS TIMESTAMP) AS estimated_ts,
           try_cast(doc ->> '$.data.shipping_limit_date' AS TIMESTAMP) AS shipping_limit_ts,
           try_cast(doc ->> '$.data.price' AS DOUBLE) AS price,
           try_cast(doc ->> '$.data.freight_value' AS DOUBLE) AS freight_value,
           lower(trim(doc ->> '$.data.payment_type', ' ')) AS payment_type,
           try_cast(doc ->> '$.data.payment_value' AS DOUBLE) AS payment_value,
           '^ *([+-]?\d+)(\.\d*)? *$' AS whole_part,
           try_cast(regexp_extract(doc ->> '$.data.payment_installments', whole_part, 1) AS INT)
               AS payment_installments,
           try_cast(regexp_extract(
               CASE event_type
                   WHEN 'ITEM_ADDED' THEN doc ->> '$.data.order_item_id'
                   WHEN 'PAYMENT_RECEIVED' THEN doc ->> '$.data.payment_sequential'
               END, whole_part, 1) AS INT) AS line_no
    FROM all_objects
),
all_judged AS (
    SELECT *,
           CASE
               WHEN doc IS NULL THEN 'malformed'
               WHEN coalesce(event_type, '')
                   NOT IN ('ORDER_SNAPSHOT', 'ITEM_ADDED', 'PAYMENT_RECEIVED') THEN 'unknown_type'
               WHEN order_id IS NULL THEN 'no_order_id'
               WHEN event_type = 'ORDER_SNAPSHOT' AND purchase_ts IS NULL THEN 'bad_purchase_time'
               WHEN event_type = 'ITEM_ADDED' AND line_no IS NULL THEN 'bad_item_number'
               WHEN event_type = 'ITEM_ADDED' AND price IS NULL THEN 'bad_price'
               WHEN event_type = 'PAYMENT_RECEIVED' AND coalesce(payment_value, 0) <= 0
                   THEN 'bad_payment_value'
           END AS reason
    FROM all_typed
),
all_valid AS (
    SELECT *,
           try_cast(price::VARCHAR AS DECIMAL(18, 2)) AS price_amount,
           try_cast(freight_value::VARCHAR AS DECIMAL(18, 2)) AS freight_amount,
           try_cast(payment_value::VARCHAR AS DECIMAL(18, 2)) AS paid_amount,
           (delivered_ts::DATE - purchase_ts::DATE)::INT AS delivery_days,
           (delivered_ts::DATE - estimated_ts::DATE)::INT AS delivery_delay_days,
           row_number() OVER (
               PARTITION BY is_archived, event_type, order_id, line_no ORDER BY sequence_number
           ) AS copy_no
    FROM all_judged WHERE reason IS NULL
),
archived_events AS (SELECT * FROM all_valid WHERE is_archived AND copy_no = 1),
bus_objects AS (SELECT * FROM all_objects WHERE NOT is_archived),
typed_events AS (SELECT * FROM all_typed WHERE NOT is_archived),
judged_events AS (SELECT * FROM all_judged WHERE NOT is_archived),
valid_events AS (SELECT * FROM all_valid WHERE NOT is_archived),
snapshots AS (SELECT * FROM valid_events WHERE event_type = 'ORDER_SNAPSHOT'),
bus_orders AS (SELECT * FROM snapshots WHERE copy_no = 1),
bus_items AS (SELECT * FROM valid_events WHERE event_type = 'ITEM_ADDED' AND copy_no = 1),
bus_payments AS (SELECT * FROM valid_events WHERE event_type = 'PAYMENT_RECEIVED' AND copy_no = 1),

-- CSV lines: their cells, and whether staging accepts them.
split_lines AS (
    SELECT *,
           [nullif(if(cell[1] = '"', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT 'customers' AS export, * FROM customer_csv
        UNION ALL
        SELECT 'products', * FROM product_csv
    )
    WHERE line_no <> 1 AND line <> ''
),
judged_lines AS (
    SELECT *,
           len(cells) = if(export = 'customers', 5, 9)
           AND len([cell FOR cell IN if(export = 'customers', cells[3:3], cells[3:9])
                    IF cell IS NOT NULL AND (NOT regexp_full_match(cell, '[+-]?\d+')
                                             OR try_cast(cell AS BIGINT) IS NULL)]) = 0
               AS is_accepted
    FROM split_lines
),
last_lines AS (
    SELECT export, cells[1] AS id, cells FROM judged_lines WHERE is_accepted
    QUALIFY row_number() OVER (PARTITION BY export, id ORDER BY line_id DESC) = 1
)
