SELECT coalesce(nullif(order_id, ''), 'unknown') AS partition_key, *
FROM (
    SELECT 'ORDER_SNAPSHOT' AS event_type,
           coalesce(order_purchase_timestamp, '') AS event_time,
           coalesce(order_id, '') AS order_id,
           coalesce(customer_id, '') AS customer_id,
           coalesce(order_status, '') AS order_status,
           NULL AS product_id,
           NULL AS seller_id
    FROM feed_orders
    UNION ALL
    SELECT 'ITEM_ADDED', coalesce(shipping_limit_date, ''), coalesce(order_id, ''), NULL, NULL,
           coalesce(product_id, ''), coalesce(seller_id, '')
    FROM feed_items
    UNION ALL
    SELECT 'PAYMENT_RECEIVED', '2025-05-01 00:00:00', coalesce(order_id, ''), NULL, NULL, NULL, NULL
    FROM feed_payments
)
