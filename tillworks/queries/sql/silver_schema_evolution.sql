SELECT event_id, event_time, ingested_at, movement_id, sku, location_id, movement_type,
    quantity_delta::BIGINT AS quantity_delta,
    if(batch_date >= '2025-03-24', sent.file_id, NULL) AS file_id, event_date, contract_version
FROM all_deliveries AS sent
WHERE dataset = 'inventory_movements' AND valid
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY ingested_at DESC, batch_date >= '2025-03-24' DESC, merit, sent.file_id DESC
) = 1
