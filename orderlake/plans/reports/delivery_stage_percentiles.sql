WITH spans AS (
    SELECT purchase_month,
           date_sub('microsecond', purchase_ts, approved_ts) AS approval,
           date_sub('microsecond', approved_ts, carrier_ts) AS handling,
           date_sub('microsecond', carrier_ts, delivered_ts) AS transit,
           date_sub('microsecond', purchase_ts, delivered_ts) AS total
    FROM first_orders
),
sorted AS (
    SELECT purchase_month, stage, count(*) AS n_orders,
           list(micros // 1000000 ORDER BY micros) AS seconds
    FROM spans UNPIVOT (micros FOR stage IN (approval, handling, transit, total))
    WHERE micros >= 0
    GROUP BY ALL
)
SELECT purchase_month, stage, n_orders,
       seconds[(n_orders * 50 + 99) // 100] AS p50_seconds,
       seconds[(n_orders * 90 + 99) // 100] AS p90_seconds,
       seconds[(n_orders * 99 + 99) // 100] AS p99_seconds
FROM sorted
