WITH sent AS (
    SELECT *, NOT bool_and(valid) OVER (PARTITION BY event_id) AS replayed,
        replayed OR batch_date >= '2025-03-24' AS knows_file
    FROM all_deliveries
    WHERE dataset = 'inventory_movements'
), accepted AS (
    SELECT * FROM sent, (VALUES (1), (2)) AS _ (version)
    WHERE valid OR (errors = ['movement_type:unsupported_value'] AND movement_type = 'WRITE_OFF')
)
SELECT version AS contract_version, event_id, event_time, ingested_at, movement_id, sku,
    if(version = 1, accepted.location_id, NULL) AS location_id,
    if(version = 2, accepted.location_id, NULL) AS site_id,
    movement_type, quantity_delta::BIGINT AS quantity_delta,
    if(version = 2 OR knows_file, accepted.file_id, NULL) AS file_id, event_date
FROM accepted
QUALIFY row_number() OVER (
    PARTITION BY version, event_id
    ORDER BY ingested_at DESC, (version = 2 OR knows_file) DESC, merit, accepted.file_id DESC
) = 1
