SELECT i.order_id, order_item_id,
       count(DISTINCT (i.row_no, d.load_seq)) AS product_matches,
       count(DISTINCT p.row_no) AS payment_matches,
       count(DISTINCT (o.row_no, c.load_seq)) AS customer_matches,
       count(*) AS n_fact_rows
FROM (SELECT *, row_number() OVER () AS row_no FROM stg_items) i
JOIN (SELECT *, row_number() OVER () AS row_no FROM stg_orders) o ON o.order_id = i.order_id
JOIN stg_customers c ON c.customer_id = o.customer_id
JOIN stg_products d ON d.product_id = i.product_id
LEFT JOIN (SELECT *, row_number() OVER () AS row_no FROM stg_payments) p
    ON p.order_id = i.order_id AND payment_sequential = order_item_id
GROUP BY ALL
HAVING count(*) > 1
