WITH visible AS (
    SELECT run_date, table_name, id, arg_max(tracked, load_seq) AS tracked
    FROM tracked_rows JOIN loads ON load_date < sees_before
    GROUP BY ALL
), first_known AS (
    -- For each load and id, the first load from then on that sees the id.
    SELECT l.run_date, table_name, id, min(v.run_date) AS known_on, arg_min(tracked, v.run_date) AS tracked
    FROM loads l JOIN visible v ON v.run_date >= l.run_date
    GROUP BY ALL
), loaded AS (
    SELECT i.*, customer_id, run_date, sees_before
    FROM first_items i JOIN first_orders o USING (order_id)
    JOIN loads ON greatest(i.ingested_at, o.ingested_at) < sees_before
    QUALIFY run_date = min(run_date) OVER (PARTITION BY order_id, order_item_id)
)
SELECT i.order_id, order_item_id, i.run_date AS loaded_on,
       customer_id, c.known_on IS DISTINCT FROM i.run_date AS customer_inferred,
       nullif(c.known_on, i.run_date) AS customer_filled_on,
       nullif(c.tracked[1], '') AS customer_city, nullif(c.tracked[2], '') AS customer_state,
       product_id, d.known_on IS DISTINCT FROM i.run_date AS product_inferred,
       nullif(d.known_on, i.run_date) AS product_filled_on,
       nullif(d.tracked[1], '') AS product_category_name,
       price_amount AS item_price, paid_amount AS payment_value
FROM loaded i
LEFT JOIN first_known c
    ON c.run_date = i.run_date AND c.table_name = 'dim_customer' AND c.id = customer_id
LEFT JOIN first_known d
    ON d.run_date = i.run_date AND d.table_name = 'dim_product' AND d.id = product_id
LEFT JOIN first_payments p
    ON p.order_id = i.order_id AND payment_sequential = order_item_id AND p.ingested_at < sees_before
