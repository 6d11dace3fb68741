SELECT * EXCLUDE (run, customer_count),
    if(run = 'full', TIMESTAMPTZ '2025-04-07 02:00:00+00', TIMESTAMPTZ '2025-04-05 02:00:00+00')
        AS refreshed_at
FROM sales_by_run
WHERE run = if(order_date BETWEEN '2025-03-31' AND '2025-04-06', 'full', 'earlier')
