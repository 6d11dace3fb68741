SELECT * FROM silver_events
QUALIFY row_number() OVER (
    PARTITION BY dataset, business_key ORDER BY event_time DESC, ingested_at DESC, event_id DESC
) = 1
