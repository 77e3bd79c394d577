WITH cells AS (
    SELECT 'customer' AS entity, load_seq, column_name, customer_id AS entity_id, load_date, cell
    FROM (SELECT load_seq, load_date, customer_id, COLUMNS('unique_id|zip_code')::VARCHAR
          FROM stg_customers)
        UNPIVOT INCLUDE NULLS
            (cell FOR column_name IN (customer_unique_id, customer_zip_code_prefix))
    UNION ALL
    SELECT 'product', load_seq, column_name, product_id, load_date, cell::VARCHAR
    FROM stg_products
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS('_(lenght|qty|g|cm)$')))
)
SELECT entity, load_seq, column_name, entity_id, load_date,
       lag(cell) OVER by_load AS old_value, cell AS new_value
FROM cells
WHERE entity_id IS NOT NULL
WINDOW by_load AS (PARTITION BY entity, entity_id, column_name ORDER BY load_seq)
QUALIFY row_number() OVER by_load > 1 AND old_value IS DISTINCT FROM new_value
