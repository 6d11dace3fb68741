SELECT run, event_date AS movement_date, location_id, sku,
    sum(quantity_delta)::BIGINT AS net_quantity_change, count(*) AS movement_count
FROM silver_by_run
WHERE dataset = 'inventory_movements'
GROUP BY ALL
