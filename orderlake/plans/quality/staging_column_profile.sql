WITH cells AS (
    SELECT 'stg_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stg_products', * FROM (SELECT COLUMNS(*)::VARCHAR FROM stg_products)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
counted AS (
    SELECT table_name, column_name,
           if(cell = '-0.0' AND column_name IN ('price', 'freight_value', 'payment_value'),
              '0.0', cell)
               AS text,
           count(text) OVER (PARTITION BY table_name, column_name, text) AS n_alike
    FROM cells
)
SELECT table_name, column_name,
       count(*) AS n_rows,
       count(*) - count(text) AS n_null,
       count(*) FILTER (text = '') AS n_empty,
       count(DISTINCT text) AS n_distinct,
       max(n_alike) AS top_count
FROM counted
GROUP BY ALL
