WITH current_rows AS (
    SELECT run_date, table_name, id, count(*) AS n
    FROM loaded_versions JOIN loads ON run_date BETWEEN effective_date AND expiration_date
    GROUP BY ALL
), fact AS (
    SELECT l.run_date AS loaded_on, i.order_id, c.n * d.n AS n
    FROM loads l
    JOIN stg_items i ON i.ingested_at < sees_before
    JOIN stg_orders o ON o.order_id = i.order_id AND o.ingested_at < sees_before
    JOIN current_rows c
        ON c.run_date = l.run_date AND c.table_name = 'dim_customer' AND c.id = customer_id
    JOIN current_rows d
        ON d.run_date = l.run_date AND d.table_name = 'dim_product' AND d.id = product_id
    LEFT JOIN stg_payments p
        ON p.order_id = i.order_id AND payment_sequential = order_item_id
        AND p.ingested_at < sees_before
    QUALIFY l.run_date = min(l.run_date) OVER (PARTITION BY i.order_id, i.order_item_id)
), transactions AS (
    SELECT run_date, order_id, sum(n)::BIGINT AS n FROM fact JOIN loads ON loaded_on <= run_date GROUP BY ALL
), items AS (
    SELECT run_date, order_id, count(*) AS n, sum(price_amount) AS prices
    FROM first_items JOIN loads ON ingested_at < sees_before GROUP BY ALL
), payments AS (
    SELECT run_date, order_id, count(*) AS n, sum(paid_amount) AS paid,
           first(payment_type ORDER BY payment_sequential NULLS LAST) AS payment_type,
           first(payment_installments ORDER BY payment_sequential NULLS LAST) AS payment_installments
    FROM first_payments JOIN loads ON ingested_at < sees_before GROUP BY run_date, order_id
)
SELECT l.run_date, order_id, purchase_date, isodow(purchase_date)::INT AS weekday_no,
       coalesce(items.n, 0) AS n_items, coalesce(payments.n, 0) AS n_payments,
       coalesce(prices, 0)::DECIMAL(28, 2) AS items_total,
       coalesce(paid, 0)::DECIMAL(28, 2) AS paid_total,
       payment_type, payment_installments,
       coalesce(transactions.n, 0) AS n_transactions, coalesce(c.n, 0) AS n_customer_rows
FROM first_orders JOIN loads l ON ingested_at < sees_before
LEFT JOIN items USING (run_date, order_id)
LEFT JOIN payments USING (run_date, order_id)
LEFT JOIN transactions USING (run_date, order_id)
LEFT JOIN current_rows c
    ON c.run_date = l.run_date AND c.table_name = 'dim_customer' AND c.id = customer_id
