SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id,
    order_status, currency, gross_amount, discount_amount, event_date, source_system,
    contract_version, TIMESTAMPTZ '2025-04-07 01:15:00+00' AS processed_at,
    errors AS dq_errors, if(valid, 'VALID', 'QUARANTINED') AS dq_status
FROM all_deliveries WHERE dataset = 'orders'
