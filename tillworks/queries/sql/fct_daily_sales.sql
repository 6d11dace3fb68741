SELECT * EXCLUDE (run, customer_count), TIMESTAMPTZ '2025-04-07 02:00:00+00' AS refreshed_at
FROM sales_by_run WHERE run = 'full'
