-- Every order delivery with its errors. `merit` ranks an event's deliveries, the best first.
SELECT *, dense_rank() OVER (
    PARTITION BY event_id
    ORDER BY ingested_at DESC, event_time DESC, order_id DESC, customer_id DESC,
        customer_email DESC NULLS LAST, store_id DESC, order_status DESC, currency DESC,
        gross_amount DESC, discount_amount DESC
) AS merit
FROM (
    SELECT * REPLACE (sha256(lower(trim(customer_email, ' '))) AS customer_email),
        'orders' AS dataset, 'order-service' AS source_system,
        order_id AS business_key, order_status AS status,
        [
            if(order_id IS NULL, 'order_id:required', NULL),
            if(customer_id IS NULL, 'customer_id:required', NULL),
            if(store_id IS NULL, 'store_id:required', NULL),
            if(order_status IS NULL, 'order_status:required', NULL),
            if(order_status NOT IN ('CREATED', 'PAID', 'FULFILLED', 'CANCELLED', 'RETURNED'),
                'order_status:unsupported_value', NULL),
            if(currency IS NULL, 'currency:required', NULL),
            if(currency NOT IN ('INR', 'USD', 'GBP', 'EUR'), 'currency:unsupported_value', NULL),
            if(gross_amount IS NULL, 'gross_amount:required', NULL),
            if(gross_amount < 0, 'gross_amount:below_minimum', NULL),
            if(discount_amount IS NULL, 'discount_amount:required', NULL),
            if(discount_amount < 0, 'discount_amount:below_minimum', NULL)
        ] AS verdicts
    FROM bronze_orders
)
