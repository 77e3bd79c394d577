SELECT 'orders' AS table_name, order_id, NULL::INT AS line_no,
       min(ingested_at) AS ingested_at, count(*) - 1 AS n_removed,
       count(DISTINCT (customer_id, order_status, purchase_ts, approved_ts, carrier_ts,
                       delivered_ts, estimated_ts)) AS n_versions
FROM stg_orders GROUP BY order_id
UNION ALL
SELECT 'items', order_id, order_item_id, min(ingested_at), count(*) - 1,
       count(DISTINCT (product_id, seller_id, shipping_limit_ts, price, freight_value))
FROM stg_items GROUP BY order_id, order_item_id
UNION ALL
SELECT 'payments', order_id, payment_sequential, min(ingested_at), count(*) - 1,
       count(DISTINCT (payment_type, payment_installments, payment_value))
FROM stg_payments GROUP BY order_id, payment_sequential
