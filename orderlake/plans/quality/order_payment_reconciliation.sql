WITH bills AS (
    SELECT order_id, sum(coalesce(price_amount, 0) + coalesce(freight_amount, 0)) AS bill
    FROM first_items GROUP BY order_id
),
receipts AS (
    SELECT order_id, sum(coalesce(paid_amount, 0)) AS receipt FROM first_payments GROUP BY order_id
)
SELECT order_id,
       coalesce(bill, 0)::DECIMAL(28, 2) AS billed,
       coalesce(receipt, 0)::DECIMAL(28, 2) AS paid,
       (paid - billed)::DECIMAL(28, 2) AS difference,
       CASE
           WHEN purchase_ts IS NULL THEN 'no_order'
           WHEN bill IS NULL THEN 'no_items'
           WHEN receipt IS NULL THEN 'no_payments'
           WHEN difference = 0 THEN 'balanced'
           WHEN difference > 0 THEN 'overpaid'
           ELSE 'underpaid'
       END AS verdict
FROM first_orders FULL JOIN bills USING (order_id) FULL JOIN receipts USING (order_id)
