SELECT purchase_month, payment_type,
       count(*) AS n_payments,
       count(DISTINCT order_id) AS n_orders,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paid_total,
       paid_total::DOUBLE / nullif(sum(paid_total) OVER (PARTITION BY purchase_month), 0) AS share,
       avg(payment_installments) AS avg_installments
FROM first_payments JOIN first_orders USING (order_id)
GROUP BY purchase_month, payment_type
