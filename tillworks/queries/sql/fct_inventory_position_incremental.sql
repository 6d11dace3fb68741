SELECT * EXCLUDE (run),
    if(run = 'full', TIMESTAMPTZ '2025-04-07 02:00:00+00', TIMESTAMPTZ '2025-04-05 02:00:00+00')
        AS refreshed_at
FROM inventory_by_run
WHERE run = 'earlier' OR (run = 'full' AND movement_date >= '2025-04-04')
QUALIFY rank() OVER (PARTITION BY movement_date, location_id, sku ORDER BY run = 'full' DESC) = 1
