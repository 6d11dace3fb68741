SELECT location_id, sku, movement_date,
    (sum(net_quantity_change) OVER days - net_quantity_change)::BIGINT AS opening_quantity,
    net_quantity_change, (sum(net_quantity_change) OVER days)::BIGINT AS closing_quantity,
    lead(movement_date) OVER days AS next_movement_date
FROM inventory_by_run WHERE run = 'full'
WINDOW days AS (PARTITION BY location_id, sku ORDER BY movement_date)
