SELECT * FROM silver_events WHERE dataset = 'inventory_movements'
