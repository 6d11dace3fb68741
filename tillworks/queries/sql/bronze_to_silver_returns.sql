SELECT event_id, event_time, ingested_at, return_id, order_id, sku, return_status, reason_code,
    quantity, refund_amount, event_date, source_system, contract_version,
    TIMESTAMPTZ '2025-04-07 01:15:00+00' AS processed_at
FROM silver_returns
