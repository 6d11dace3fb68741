SELECT event_id, event_time, ingested_at, payment_id, order_id, payment_status, payment_method,
    currency, amount, event_date, source_system, contract_version,
    TIMESTAMPTZ '2025-04-07 01:15:00+00' AS processed_at
FROM silver_payments
