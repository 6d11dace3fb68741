SELECT * EXCLUDE (run), TIMESTAMPTZ '2025-04-07 02:00:00+00' AS refreshed_at
FROM inventory_by_run WHERE run = 'full'
