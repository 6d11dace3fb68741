-- Every payment delivery with its errors. `merit` ranks an event's deliveries, the best first.
SELECT *, 'payments' AS dataset, 'payment-service' AS source_system,
    payment_id AS business_key, payment_status AS status,
    [
        if(payment_id IS NULL, 'payment_id:required', NULL),
        if(order_id IS NULL, 'order_id:required', NULL),
        if(payment_status IS NULL, 'payment_status:required', NULL),
        if(payment_status NOT IN ('AUTHORIZED', 'CAPTURED', 'FAILED', 'REFUNDED'),
            'payment_status:unsupported_value', NULL),
        if(payment_method IS NULL, 'payment_method:required', NULL),
        if(payment_method NOT IN ('CARD', 'UPI', 'WALLET', 'BANK_TRANSFER', 'COD'),
            'payment_method:unsupported_value', NULL),
        if(currency IS NULL, 'currency:required', NULL),
        if(currency NOT IN ('INR', 'USD', 'GBP', 'EUR'), 'currency:unsupported_value', NULL),
        if(amount IS NULL, 'amount:required', NULL),
        if(amount < 0, 'amount:below_minimum', NULL)
    ] AS verdicts,
    dense_rank() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at DESC, event_time DESC, payment_id DESC, order_id DESC,
            payment_status DESC, payment_method DESC, currency DESC, amount DESC
    ) AS merit
FROM bronze_payments
