SELECT *, row_number() OVER (ORDER BY load_no, order_id, order_item_id) AS transaction_key
FROM (
    SELECT order_id, order_item_id, if(ingested_at < DATE '2024-09-01', 1, 2) AS load_no
    FROM first_items
)
