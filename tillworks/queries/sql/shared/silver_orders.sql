SELECT * FROM silver_events WHERE dataset = 'orders'
