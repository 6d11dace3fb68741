SELECT * EXCLUDE (run, changed), TIMESTAMPTZ '2025-04-07 02:00:00+00' AS refreshed_at
FROM fulfillment_by_run WHERE run = 'full'
