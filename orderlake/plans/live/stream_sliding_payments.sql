SELECT time_bucket(INTERVAL 15 MINUTE, arrival_ts) - to_minutes(back) AS window_start,
       payment_type,
       count(*) AS n_payments,
       coalesce(sum(paid_amount), 0)::DECIMAL(28, 2) AS paid_total
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM bus_payments)
GROUP BY ALL
