WITH placed AS (
    SELECT *, date_trunc('minute', arrival_ts) AS arrival_minute,
           ('0x' || md5(partition_key)[1])::INT // 2 AS shard
    FROM bus_objects
)
SELECT shard,
       count(*) AS n_records,
       sum(n_bytes)::BIGINT AS n_bytes,
       max(minute_records) AS peak_minute_records,
       max(minute_bytes)::BIGINT AS peak_minute_bytes,
       count(DISTINCT partition_key) AS n_keys,
       max(key_records) AS top_key_records,
       top_key_records / n_records AS top_key_share
FROM (
    SELECT *,
           count(*) OVER (PARTITION BY shard, arrival_minute) AS minute_records,
           sum(n_bytes) OVER (PARTITION BY shard, arrival_minute) AS minute_bytes,
           count(*) OVER (PARTITION BY partition_key) AS key_records
    FROM placed
)
GROUP BY shard
