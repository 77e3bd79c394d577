WITH sent AS (
    SELECT 'orders' AS feed, order_id, NULL AS line,
           try_cast(order_purchase_timestamp AS TIMESTAMP) IS NOT NULL AS has_value
    FROM feed_orders
    UNION ALL
    SELECT 'items', order_id, order_item_id, try_cast(price AS DOUBLE) IS NOT NULL FROM feed_items
    UNION ALL
    SELECT 'payments', order_id, payment_sequential, (try_cast(payment_value AS DOUBLE) > 0) IS TRUE
    FROM feed_payments
), judged AS (
    SELECT feed, coalesce(order_id, '') AS order_id,
           try_cast(regexp_extract(line, '^ *([+-]?\d+)(\.\d*)? *$', 1) AS INT) AS line_no,
           has_value AND (feed <> 'items' OR line_no IS NOT NULL) AS is_valid
    FROM sent
), counted AS (
    SELECT feed, order_id, count(*) AS n_sent, count(*) FILTER (NOT is_valid) AS n_rejected,
           count(DISTINCT [line_no]) FILTER (is_valid) AS n_stored
    FROM judged GROUP BY ALL
)
SELECT feed, order_id, n_sent, n_rejected, n_sent - n_rejected - n_stored AS n_duplicates, n_stored
FROM counted
