SELECT * EXCLUDE (turn) FROM (
    SELECT *, 0 AS turn FROM stored_orders
    UNION ALL
    SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id,
        order_status, currency, gross_amount, discount_amount, event_date, source_system,
        contract_version, TIMESTAMPTZ '2025-04-07 01:15:00+00', 1
    FROM silver_orders
)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, turn DESC) = 1
