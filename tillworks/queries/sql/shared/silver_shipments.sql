SELECT * FROM silver_events WHERE dataset = 'shipments'
