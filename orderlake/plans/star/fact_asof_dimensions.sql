SELECT order_id, order_item_id, purchase_date,
       c.load_seq IS NOT NULL AS customer_found, customer_city, customer_state,
       p.load_seq IS NOT NULL AS product_found, product_category_name
FROM sold_items i
LEFT JOIN stg_customers c ON c.customer_id = i.customer_id AND c.load_date <= purchase_date
LEFT JOIN stg_products p ON p.product_id = i.product_id AND p.load_date <= purchase_date
QUALIFY row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY c.load_date DESC, c.load_seq DESC, p.load_date DESC, p.load_seq DESC
) = 1
