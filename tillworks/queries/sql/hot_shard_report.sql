WITH sized AS (
    SELECT shard, shard_key, timezone('UTC', arrived_at)::DATE AS arrival_date,
        date_trunc('second', arrived_at) AS clock_second, strlen(payload) AS bytes
    FROM (SELECT DISTINCT * FROM stream_records)
)
SELECT shard, arrival_date, count(*) AS records, sum(bytes)::BIGINT AS payload_bytes,
    max(second_records) AS peak_second_records, max(second_bytes)::BIGINT AS peak_second_bytes,
    first(shard_key ORDER BY key_records DESC, shard_key) AS top_key,
    max(key_records) AS top_key_records, count(*) / max(day_records) AS day_share
FROM (
    SELECT *, count(*) OVER (PARTITION BY shard, clock_second) AS second_records,
        sum(bytes) OVER (PARTITION BY shard, clock_second) AS second_bytes,
        count(*) OVER (PARTITION BY shard, arrival_date, shard_key) AS key_records,
        count(*) OVER (PARTITION BY arrival_date) AS day_records
    FROM sized
)
GROUP BY ALL
