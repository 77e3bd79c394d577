SELECT 'orders' AS table_name, purchase_date,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_orders
FROM measured_orders
GROUP BY purchase_date
UNION ALL
SELECT 'items', NULL, count(*), count(DISTINCT order_id) FROM stg_items
UNION ALL
SELECT 'payments', NULL, count(*), count(DISTINCT order_id) FROM stg_payments
