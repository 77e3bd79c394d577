WITH fact AS (
    SELECT run_date AS effective_date
    FROM loads
    JOIN stg_items i ON i.ingested_at < sees_before
    JOIN stg_orders o ON o.order_id = i.order_id AND o.ingested_at < sees_before
    JOIN loaded_versions c ON c.table_name = 'dim_customer' AND c.id = customer_id
        AND run_date BETWEEN c.effective_date AND c.expiration_date
    JOIN loaded_versions d ON d.table_name = 'dim_product' AND d.id = product_id
        AND run_date BETWEEN d.effective_date AND d.expiration_date
    LEFT JOIN stg_payments p
        ON p.order_id = i.order_id AND payment_sequential = order_item_id
        AND p.ingested_at < sees_before
    QUALIFY run_date = min(run_date) OVER (PARTITION BY i.order_id, i.order_item_id)
),
stored AS (
    SELECT table_name, effective_date, expiration_date FROM loaded_versions
    UNION ALL
    SELECT 'fact_order_transactions', effective_date, NULL FROM fact
    UNION ALL
    SELECT unnest(['dim_customer', 'dim_product', 'fact_order_transactions']), NULL, NULL
)
SELECT run_date, table_name,
       count(*) FILTER (effective_date = run_date) AS rows_inserted,
       count(*) FILTER (expiration_date = run_date - 1) AS rows_expired,
       count(*) FILTER (effective_date <= run_date) AS rows_total
FROM (SELECT *, unnest((SELECT list(run_date) FROM loads)) AS run_date FROM stored)
GROUP BY ALL
