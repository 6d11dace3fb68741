WITH faults AS (
    SELECT line,
        list(
            field_name || CASE
                WHEN is_null THEN ':required'
                WHEN kind = 'text' THEN ':unsupported_value'
                ELSE ':below_minimum'
            END ORDER BY place
        ) AS errors
    FROM payload_values WHERE breaks_rule GROUP BY line
), sent AS (
    SELECT *, sha256(lower(trim(customer_email, ' '))) AS email_hash
    FROM (SELECT *, timezone('UTC', arrived_at)::DATE AS batch_date FROM parsed_records)
    JOIN ready_markers USING (batch_date)
    LEFT JOIN faults USING (line)
    WHERE batch_date = '2025-04-06' OR (valid AND batch_date < '2025-04-06')
)
SELECT dataset, event_id, event_time, ingested_at,
    CASE dataset
        WHEN 'orders' THEN order_id ELSE coalesce(payment_id, movement_id, shipment_id, return_id)
    END AS business_key,
    coalesce(order_status, payment_status, movement_type, shipment_status, return_status) AS status,
    email_hash AS customer_email,
    coalesce(gross_amount, sent.amount, refund_amount) AS amount,
    coalesce(quantity_delta, sent.quantity) AS quantity,
    promised_date, timezone('UTC', event_time)::DATE AS event_date,
    timezone('UTC', batch_date + INTERVAL '25 hours 15 minutes') AS processed_at,
    coalesce(errors, []) AS dq_errors
FROM sent
QUALIFY NOT valid OR row_number() OVER (
    PARTITION BY valid, dataset, event_id
    ORDER BY ingested_at DESC, batch_date = '2025-04-06' DESC, event_time DESC, business_key DESC,
        order_id DESC, sku DESC, customer_id DESC, email_hash DESC NULLS LAST, store_id DESC,
        location_id DESC, carrier DESC, status DESC, payment_method DESC, currency DESC,
        gross_amount DESC, discount_amount DESC, sent.amount DESC, quantity_delta DESC,
        promised_date DESC NULLS LAST, delivered_at DESC NULLS LAST, reason_code DESC,
        sent.quantity DESC, refund_amount DESC NULLS LAST, batch_date DESC
) = 1
