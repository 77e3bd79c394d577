WITH leads AS (
    SELECT order_id,
           date_sub('microsecond', approved_ts, purchase_ts) AS approved_before_purchase,
           date_sub('microsecond', carrier_ts, approved_ts) AS carrier_before_approved,
           date_sub('microsecond', delivered_ts, carrier_ts) AS delivered_before_carrier,
           date_sub('microsecond', delivered_ts, purchase_ts) AS delivered_before_purchase,
           date_sub('microsecond', estimated_ts, purchase_ts) AS estimated_before_purchase
    FROM first_orders
)
SELECT order_id, rule_name, micros // 1000000 AS seconds_early
FROM leads UNPIVOT (micros FOR rule_name IN (COLUMNS('_before_')))
WHERE micros > 0
UNION ALL
SELECT order_id, 'delivered_without_time', NULL
FROM first_orders
WHERE order_status = 'delivered' AND delivered_ts IS NULL
