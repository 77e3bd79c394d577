SELECT i.order_id, order_item_id,
       o.order_id IS NULL AS order_missing,
       o.order_id IS NOT NULL AND c.customer_id IS NULL AS customer_missing,
       p.product_id IS NULL AS product_missing,
       i.ingested_at AS waiting_since
FROM first_items i
LEFT JOIN first_orders o ON o.order_id = i.order_id
LEFT JOIN latest_customers c ON c.customer_id = o.customer_id
LEFT JOIN latest_products p ON p.product_id = i.product_id
WHERE order_missing OR customer_missing OR product_missing
