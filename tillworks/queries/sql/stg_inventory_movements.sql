SELECT movement_id, sku, location_id, movement_type, quantity_delta,
    event_time AS movement_timestamp, event_date AS movement_date, processed_at
FROM silver_movements
