SELECT 'orders' AS sink, order_id, count(*) AS n_rows FROM bus_orders GROUP BY order_id
UNION ALL
SELECT 'items', order_id, count(*) FROM bus_items GROUP BY order_id
UNION ALL
SELECT 'payments', order_id, count(*) FROM bus_payments GROUP BY order_id
UNION ALL
SELECT 'raw', NULL, count(*) FROM bus_records
