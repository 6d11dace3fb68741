SELECT dataset, business_key, event_id, event_time, ingested_at, status, event_count,
    first_event_time
FROM current_events
JOIN (
    SELECT dataset, business_key, count(*) AS event_count, min(event_time) AS first_event_time
    FROM silver_events GROUP BY ALL
) USING (dataset, business_key)
