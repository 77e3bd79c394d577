WITH plans AS (
    SELECT purchase_month,
           (coalesce(paid_amount, 0)::DECIMAL(28, 2) * 100)::BIGINT AS cents,
           if(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS n
    FROM first_payments JOIN first_orders USING (order_id)
)
SELECT purchase_month,
       (purchase_month + to_months(step))::DATE AS due_month,
       count(*) AS n_installments,
       (sum(cents // n + if(step = 0, cents % n, 0))::DECIMAL(30) * 0.01)::DECIMAL(28, 2)
           AS amount_due
FROM (SELECT *, unnest(range(n)) AS step FROM plans)
GROUP BY ALL
