WITH delayed AS (
    SELECT shard, to_timestamp(floor(epoch(date_trunc('second', arrived_at)) / 300) * 300) AS period_start,
        min(epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS least_delay_seconds
    FROM parsed_records JOIN (SELECT DISTINCT record_id, shard FROM stream_records) USING (record_id)
    WHERE event_time BETWEEN arrived_at - INTERVAL 365 DAYS AND arrived_at
    GROUP BY 1, 2
    HAVING least_delay_seconds > 300
)
SELECT *,
    count(*) OVER (
        PARTITION BY shard ORDER BY period_start
        RANGE BETWEEN INTERVAL 10 MINUTES PRECEDING AND CURRENT ROW
    ) = 3 AS alarm
FROM delayed
