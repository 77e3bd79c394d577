SELECT time_bucket(INTERVAL 5 MINUTE, arrival_ts) AS window_start,
       if(event_type IN ('ORDER_SNAPSHOT', 'ITEM_ADDED', 'PAYMENT_RECEIVED'), event_type, 'other')
           AS kind,
       count(*) AS n_events,
       sum(n_bytes)::BIGINT AS n_bytes
FROM typed_events
GROUP BY ALL
