SELECT d.event_type,
       CASE
           WHEN d.arrival_ts < o.arrival_ts + INTERVAL 1 MINUTE THEN 'under_1m'
           WHEN d.arrival_ts < o.arrival_ts + INTERVAL 1 HOUR THEN 'under_1h'
           WHEN d.arrival_ts < o.arrival_ts + INTERVAL 1 DAY THEN 'under_1d'
           ELSE 'longer'
       END AS delay_band,
       count(*) AS n_duplicates,
       count(*) FILTER (d.payload <> o.payload) AS n_conflicting
FROM valid_events d
JOIN valid_events o ON o.event_type = d.event_type AND o.order_id = d.order_id
    AND o.line_no IS NOT DISTINCT FROM d.line_no
WHERE o.copy_no = 1 AND d.copy_no > 1
GROUP BY ALL
