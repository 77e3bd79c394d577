SELECT event_type, 'sound' AS verdict,
       count(*) FILTER (copy_no = 1) AS n_keys,
       count(*) AS n_archived,
       n_keys AS n_processed,
       n_keys AS n_staged
FROM valid_events
GROUP BY event_type
