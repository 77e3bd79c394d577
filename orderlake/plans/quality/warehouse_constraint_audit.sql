WITH cells AS (
    SELECT 'stg_orders' AS table_name, *
    FROM (SELECT order_id, customer_id, order_status FROM stg_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_items', *
    FROM (SELECT COLUMNS(['order_id', 'product_id', 'seller_id', 'price', 'freight_value'])::VARCHAR
          FROM stg_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_payments', *
    FROM (SELECT COLUMNS(['order_id', 'payment_type', 'payment_value'])::VARCHAR FROM stg_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_customers', *
    FROM (SELECT customer_id, customer_unique_id, customer_city, customer_state FROM stg_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_products', *
    FROM (SELECT product_id, product_category_name FROM stg_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
checked AS (
    SELECT *, 'not_null' AS rule_name, cell IS NULL AS broken
    FROM cells WHERE column_name IN ('customer_id', 'product_id')
    UNION ALL
    SELECT *, 'too_long', strlen(cell) > if(column_name = 'order_status', 50, 256)
    FROM cells WHERE column_name NOT IN ('price', 'freight_value', 'payment_value')
    UNION ALL
    SELECT *, 'bad_amount', abs(try_cast(cell AS DOUBLE)) >= 1e16
    FROM cells WHERE column_name IN ('price', 'freight_value', 'payment_value')
)
SELECT table_name, column_name, rule_name,
       count(*) AS n_rows, count(*) FILTER (broken) AS n_violations
FROM checked
GROUP BY ALL
