SELECT DISTINCT event_id, event_time, ingested_at, payment_id, order_id, payment_status,
    payment_method, currency, amount
FROM all_deliveries WHERE dataset = 'payments' AND valid
