SELECT arrival_date, sum(bytes) / 86400 AS mean_bytes_per_second,
    max(second_bytes)::BIGINT AS peak_second_bytes,
    max(second_records) AS peak_second_records,
    ceil(1.25 * greatest(peak_second_bytes / 1048576, peak_second_records / 1000))::BIGINT
        AS shards_needed,
    bool_or(key_bytes > 1048576 OR key_records > 1000) AS key_exceeds_shard
FROM (
    SELECT timezone('UTC', arrived_at)::DATE AS arrival_date, strlen(payload) AS bytes,
        sum(bytes) OVER same_second AS second_bytes, count(*) OVER same_second AS second_records,
        sum(bytes) OVER same_key AS key_bytes, count(*) OVER same_key AS key_records
    FROM (SELECT DISTINCT *, date_trunc('second', arrived_at) AS second FROM stream_records)
    WINDOW same_second AS (PARTITION BY second), same_key AS (PARTITION BY second, shard_key)
)
GROUP BY arrival_date
