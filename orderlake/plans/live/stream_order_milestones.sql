SELECT *,
       (delivered_ts::DATE - purchase_ts::DATE)::INT AS delivery_days,
       (delivered_ts::DATE - estimated_ts::DATE)::INT AS delivery_delay_days
FROM (
    -- arg_max passes over nulls.
    SELECT order_id,
           arg_max(purchase_ts, sequence_number) AS purchase_ts,
           arg_max(approved_ts, sequence_number) AS approved_ts,
           arg_max(carrier_ts, sequence_number) AS carrier_ts,
           arg_max(delivered_ts, sequence_number) AS delivered_ts,
           arg_max(estimated_ts, sequence_number) AS estimated_ts
    FROM snapshots
    GROUP BY order_id
)
