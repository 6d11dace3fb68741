SELECT dataset, max(ingested_at) AS last_processed_at,
    (epoch_us(TIMESTAMPTZ '2025-04-07 00:00:00+00') - epoch_us(last_processed_at)) / 1e6
        AS age_seconds,
    CASE
        WHEN age_seconds IS NULL OR age_seconds > 5400 THEN 'error'
        WHEN age_seconds > 1800 THEN 'warn'
        ELSE 'pass'
    END AS status
FROM (SELECT DISTINCT dataset FROM declared_fields) LEFT JOIN silver_events USING (dataset)
GROUP BY dataset
