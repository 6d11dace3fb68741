SELECT dataset, batch_date, stage, count(*) AS event_count,
    quantile_cont(seconds, 0.5) AS p50,
    quantile_cont(seconds, 0.95) AS p95,
    quantile_cont(seconds, 0.99) AS p99,
    max(seconds) AS max_seconds,
    count(*) FILTER (seconds < 900) AS under_15_minutes
FROM (
    SELECT dataset, batch_date,
        (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS ingest,
        (epoch_us(processed_at) - epoch_us(ingested_at)) / 1e6 AS publish
    FROM silver_events
) UNPIVOT (seconds FOR stage IN (ingest, publish))
GROUP BY ALL
