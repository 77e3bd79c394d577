SELECT 'orders' AS table_name, purchase_ts::DATE AS purchase_date,
       count(*) AS n_rows, count(DISTINCT order_id) AS n_ids
FROM bus_orders GROUP BY ALL
UNION ALL
SELECT 'items', NULL, count(*), count(DISTINCT order_id) FROM bus_items
UNION ALL
SELECT 'payments', NULL, count(*), count(DISTINCT order_id) FROM bus_payments
UNION ALL
SELECT 'customers', NULL, count(*), count(DISTINCT cells[1])
FROM judged_lines WHERE is_accepted AND export = 'customers'
UNION ALL
SELECT 'products', NULL, count(*), count(DISTINCT cells[1])
FROM judged_lines WHERE is_accepted AND export = 'products'
