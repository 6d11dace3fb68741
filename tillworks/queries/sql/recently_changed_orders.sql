SELECT DISTINCT order_id FROM silver_events
WHERE order_id IS NOT NULL AND processed_at >= TIMESTAMPTZ '2025-04-04 02:00:00+00'
