-- Every return delivery with its errors. `merit` ranks an event's deliveries, the best first.
SELECT *, 'returns' AS dataset, 'returns-service' AS source_system,
    return_id AS business_key, return_status AS status,
    [
        if(return_id IS NULL, 'return_id:required', NULL),
        if(order_id IS NULL, 'order_id:required', NULL),
        if(sku IS NULL, 'sku:required', NULL),
        if(return_status IS NULL, 'return_status:required', NULL),
        if(return_status NOT IN ('REQUESTED', 'APPROVED', 'RECEIVED', 'REJECTED', 'REFUNDED'),
            'return_status:unsupported_value', NULL),
        if(reason_code IS NULL, 'reason_code:required', NULL),
        if(quantity IS NULL, 'quantity:required', NULL),
        if(quantity < 1, 'quantity:below_minimum', NULL),
        if(refund_amount < 0, 'refund_amount:below_minimum', NULL)
    ] AS verdicts,
    dense_rank() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at DESC, event_time DESC, return_id DESC, order_id DESC, sku DESC,
            return_status DESC, reason_code DESC, quantity DESC, refund_amount DESC NULLS LAST
    ) AS merit
FROM bronze_returns
