WITH ingested AS (
    SELECT 'orders' AS table_name, order_id, ingested_at FROM first_orders
    UNION ALL
    SELECT 'items', order_id, ingested_at FROM first_items
    UNION ALL
    SELECT 'payments', order_id, ingested_at FROM first_payments
),
sorted AS (
    SELECT table_name, purchase_month, count(*) AS n_rows,
           list_sort(list((r.ingested_at::DATE - purchase_date)::INT)) AS days
    FROM ingested r JOIN first_orders USING (order_id)
    GROUP BY ALL
)
SELECT table_name, purchase_month, n_rows,
       days[(n_rows * 50 + 99) // 100] AS p50_days,
       days[(n_rows * 95 + 99) // 100] AS p95_days,
       days[(n_rows * 99 + 99) // 100] AS p99_days,
       days[n_rows] AS max_days
FROM sorted
