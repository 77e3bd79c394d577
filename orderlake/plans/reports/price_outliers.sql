SELECT order_id, order_item_id, product_id, price,
       median(price) OVER (PARTITION BY product_id) AS median_price,
       count(*) OVER (PARTITION BY product_id) AS n_items,
       CASE WHEN price > median_price * 4 THEN 'high' WHEN price < median_price / 4 THEN 'low' END
           AS direction
FROM first_items
WHERE isfinite(price) AND product_id <> ''
QUALIFY n_items >= 5 AND median_price > 0 AND direction IS NOT NULL
