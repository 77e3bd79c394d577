SELECT date_trunc('week', purchase_ts)::DATE AS week_start,
       count(*) AS n_orders,
       count(coalesce(delivered_ts, carrier_ts, approved_ts)) AS n_approved,
       count(coalesce(delivered_ts, carrier_ts)) AS n_shipped,
       count(delivered_ts) AS n_delivered,
       count(*) FILTER (order_status = 'canceled') AS n_canceled,
       n_delivered / n_orders AS delivered_rate
FROM first_orders
GROUP BY week_start
