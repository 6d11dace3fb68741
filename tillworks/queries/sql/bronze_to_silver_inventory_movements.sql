SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type,
    quantity_delta, event_date, source_system, contract_version,
    TIMESTAMPTZ '2025-04-07 01:15:00+00' AS processed_at
FROM silver_movements
