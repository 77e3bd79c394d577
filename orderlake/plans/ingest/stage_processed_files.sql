WITH waves (load_no, sees_before) AS (
    VALUES (1, DATE '2024-05-01'), (2, DATE '2024-09-01'),
           (3, DATE 'infinity'), (4, DATE 'infinity')
),
staged AS (
    SELECT 'orders' AS table_name, load_no, order_id, ingested_at
    FROM waves LEFT JOIN stg_orders ON ingested_at < sees_before
    UNION ALL
    SELECT 'items', load_no, order_id, ingested_at
    FROM waves LEFT JOIN stg_items ON ingested_at < sees_before
    UNION ALL
    SELECT 'payments', load_no, order_id, ingested_at
    FROM waves LEFT JOIN stg_payments ON ingested_at < sees_before
)
SELECT table_name, load_no,
       count(order_id) - lag(count(order_id), 1, 0) OVER (PARTITION BY table_name ORDER BY load_no)
           AS rows_added,
       count(order_id) AS rows_total,
       count(DISTINCT order_id) AS n_orders,
       max(ingested_at) AS last_ingested_at
FROM staged
GROUP BY table_name, load_no
