WITH taken AS (
    SELECT event_type, arrival_ts, doc -> 'data' AS fields,
           count(*) OVER (PARTITION BY event_type) AS n_taken
    FROM typed_events
    WHERE event_type IS NOT NULL AND json_type(doc, '$.data') = 'OBJECT'
)
SELECT event_type, field_name,
       count(*) AS n_records,
       count(*) FILTER (coalesce(cell, '') = '') AS n_blank,
       count(*) / max(n_taken) AS share,
       min(arrival_ts) AS first_seen,
       max(arrival_ts) AS last_seen
FROM (
    SELECT *, unnest(json_keys(fields)) AS field_name, unnest(fields ->> '$.*') AS cell FROM taken
)
GROUP BY ALL
