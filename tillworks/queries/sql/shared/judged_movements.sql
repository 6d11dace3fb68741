-- Every movement delivery with its errors. `merit` ranks an event's deliveries, the best first.
SELECT *, 'inventory_movements' AS dataset, 'inventory-service' AS source_system,
    movement_id AS business_key, movement_type AS status,
    [
        if(movement_id IS NULL, 'movement_id:required', NULL),
        if(sku IS NULL, 'sku:required', NULL),
        if(location_id IS NULL, 'location_id:required', NULL),
        if(movement_type IS NULL, 'movement_type:required', NULL),
        if(movement_type NOT IN
                ('RECEIPT', 'SALE', 'RETURN', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT'),
            'movement_type:unsupported_value', NULL),
        if(quantity_delta IS NULL, 'quantity_delta:required', NULL)
    ] AS verdicts,
    dense_rank() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at DESC, event_time DESC, movement_id DESC, sku DESC, location_id DESC,
            movement_type DESC, quantity_delta DESC
    ) AS merit
FROM bronze_inventory_movements
