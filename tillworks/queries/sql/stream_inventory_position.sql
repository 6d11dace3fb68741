SELECT * EXCLUDE (run) FROM inventory_by_run WHERE run = 'full'
