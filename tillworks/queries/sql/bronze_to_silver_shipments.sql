SELECT event_id, event_time, ingested_at, shipment_id, order_id, carrier, shipment_status,
    promised_date, delivered_at, event_date, source_system, contract_version,
    TIMESTAMPTZ '2025-04-07 01:15:00+00' AS processed_at
FROM silver_shipments
