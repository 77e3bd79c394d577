WITH baskets AS (
    SELECT order_id, customer_id, purchase_ts, list(product_id ORDER BY product_id) AS basket
    FROM sold_items
    WHERE product_id IS NOT NULL AND customer_id <> ''
    GROUP BY ALL
)
SELECT order_id, lag(order_id) OVER by_time AS previous_order_id, customer_id,
       date_sub('second', lag(purchase_ts) OVER by_time, purchase_ts) AS gap_seconds
FROM baskets
WINDOW by_time AS (PARTITION BY customer_id, basket ORDER BY purchase_ts, order_id)
QUALIFY purchase_ts <= lag(purchase_ts) OVER by_time + INTERVAL 10 MINUTE
