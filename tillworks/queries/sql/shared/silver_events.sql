SELECT * FROM all_deliveries WHERE valid
QUALIFY row_number() OVER (PARTITION BY dataset, event_id ORDER BY merit, batch_date DESC) = 1
