WITH visible_keys AS (
    SELECT run_date, table_name, id, max(load_seq) AS key
    FROM tracked_rows JOIN loads ON load_date < sees_before
    GROUP BY ALL
)
SELECT i.order_id, i.order_item_id, c.key AS customer_key, d.key AS product_key,
       strftime(purchase_ts, '%Y%m%d')::INT AS purchase_date_key,
       strftime(approved_ts, '%Y%m%d')::INT AS approved_date_key,
       strftime(delivered_ts, '%Y%m%d')::INT AS delivered_date_key,
       order_status, seller_id, payment_type, payment_sequential, payment_installments,
       price_amount AS item_price, freight_amount AS freight_value, paid_amount AS payment_value,
       delivery_days, delivery_delay_days, l.run_date AS loaded_on
FROM loads l
JOIN priced_items i ON i.ingested_at < sees_before
JOIN measured_orders o ON o.order_id = i.order_id AND o.ingested_at < sees_before
JOIN visible_keys c
    ON c.run_date = l.run_date AND c.table_name = 'dim_customer' AND c.id = customer_id
JOIN visible_keys d
    ON d.run_date = l.run_date AND d.table_name = 'dim_product' AND d.id = product_id
LEFT JOIN priced_payments p
    ON p.order_id = i.order_id AND payment_sequential = order_item_id
    AND p.ingested_at < sees_before
QUALIFY l.run_date = min(l.run_date) OVER (PARTITION BY i.order_id, i.order_item_id)
