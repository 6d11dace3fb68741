SELECT dataset, event_id, event_time, ingested_at,
    coalesce(payment_id, movement_id, shipment_id, return_id, order_id) AS business_key,
    coalesce(order_status, payment_status, movement_type, shipment_status, return_status) AS status,
    email_hash AS customer_email,
    coalesce(gross_amount, sent.amount, refund_amount) AS amount,
    coalesce(quantity_delta, sent.quantity) AS quantity,
    promised_date, timezone('UTC', event_time)::DATE AS event_date
FROM (SELECT *, sha256(lower(trim(customer_email, ' '))) AS email_hash FROM parsed_records) AS sent
WHERE valid
-- One list serves all datasets: it keeps the declared order of each, and other fields are null.
QUALIFY row_number() OVER (
    PARTITION BY dataset, event_id
    ORDER BY ingested_at DESC, event_time DESC, business_key DESC, order_id DESC, sku DESC,
        customer_id DESC, email_hash DESC NULLS LAST, store_id DESC, location_id DESC, carrier DESC,
        status DESC, payment_method DESC, currency DESC, gross_amount DESC, discount_amount DESC,
        sent.amount DESC, quantity_delta DESC, promised_date DESC NULLS LAST,
        delivered_at DESC NULLS LAST, reason_code DESC, sent.quantity DESC,
        refund_amount DESC NULLS LAST
) = 1
