WITH payments AS (
    SELECT p.order_id, coalesce(paid_amount, 0) AS paid, i.order_id IS NOT NULL AS is_paired
    FROM first_payments p
    LEFT JOIN first_items i ON i.order_id = p.order_id AND order_item_id = payment_sequential
)
SELECT order_id,
       count(*) AS n_payments,
       count(*) FILTER (NOT is_paired) AS n_unpaired,
       sum(paid)::DECIMAL(28, 2) AS paid_total,
       sum(if(is_paired, paid, 0))::DECIMAL(28, 2) AS paired_total,
       sum(if(is_paired, 0, paid))::DECIMAL(28, 2) AS lost_total
FROM payments
GROUP BY order_id
HAVING n_unpaired > 0
