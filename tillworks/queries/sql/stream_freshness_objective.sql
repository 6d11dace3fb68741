SELECT dataset, to_timestamp(floor(epoch(date_trunc('second', arrived_at)) / 900) * 900) AS period_start,
    count(*) AS records, count(*) FILTER (lag_seconds IS NULL) AS untimed_records,
    count(*) FILTER (lag_seconds >= 900) AS late_records, max(lag_seconds) AS max_lag_seconds,
    late_records = 0 AS objective_met
FROM (
    SELECT DISTINCT record_id, dataset, arrived_at,
        (epoch_us(arrived_at) - epoch_us(event_time)) / 1e6 AS lag_seconds
    FROM parsed_records
)
GROUP BY 1, 2
