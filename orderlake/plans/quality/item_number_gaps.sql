SELECT order_id,
       lag(order_item_id, 1, 0) OVER (PARTITION BY order_id ORDER BY order_item_id) + 1
           AS first_missing,
       order_item_id - 1 AS last_missing,
       order_item_id - first_missing AS n_missing
FROM first_items
WHERE order_item_id > 0
QUALIFY n_missing > 0
