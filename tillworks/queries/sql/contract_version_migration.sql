SELECT event_id, event_time, ingested_at, return_id, order_id, sku, return_status,
    quantity AS returned_units, refund_amount, event_date, source_system, 2 AS contract_version,
    bool_or(valid) OVER (PARTITION BY event_id) AS in_version_1
FROM all_deliveries
WHERE dataset = 'returns' AND (valid OR errors = ['reason_code:required'])
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY (ingested_at, event_time, return_id, order_id, sku, return_status, quantity) DESC,
        refund_amount DESC NULLS LAST
) = 1
