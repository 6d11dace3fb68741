SELECT * EXCLUDE (run, changed),
    if(run = 'full', TIMESTAMPTZ '2025-04-07 02:00:00+00', TIMESTAMPTZ '2025-04-05 02:00:00+00')
        AS refreshed_at
FROM fulfillment_by_run
WHERE run = 'earlier' OR (run = 'full' AND changed)
QUALIFY rank() OVER (PARTITION BY order_id ORDER BY run = 'full' DESC) = 1
