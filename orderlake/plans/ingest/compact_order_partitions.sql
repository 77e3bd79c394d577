SELECT purchase_date,
       purchase_date < DATE '2024-12-01' AS is_closed,
       count(*) AS n_rows,
       count(DISTINCT order_id) AS n_orders,
       max(ingested_at) AS last_ingested_at
FROM measured_orders
GROUP BY purchase_date
