SELECT record_id, dataset,
    max(as_text) FILTER (field_name = 'event_id') AS event_id,
    max(as_time) FILTER (field_name = 'event_time') AS event_time,
    max(as_time) FILTER (field_name = 'ingested_at') AS ingested_at,
    max(as_text) FILTER (field_name = 'order_id') AS order_id,
    max(as_text) FILTER (field_name = 'customer_id') AS customer_id,
    max(as_text) FILTER (field_name = 'customer_email') AS customer_email,
    max(as_text) FILTER (field_name = 'store_id') AS store_id,
    max(as_text) FILTER (field_name = 'order_status') AS order_status,
    max(as_text) FILTER (field_name = 'currency') AS currency,
    max(as_number) FILTER (field_name = 'gross_amount') AS gross_amount,
    max(as_number) FILTER (field_name = 'discount_amount') AS discount_amount,
    max(as_text) FILTER (field_name = 'payment_id') AS payment_id,
    max(as_text) FILTER (field_name = 'payment_status') AS payment_status,
    max(as_text) FILTER (field_name = 'payment_method') AS payment_method,
    max(as_number) FILTER (field_name = 'amount') AS amount,
    max(as_text) FILTER (field_name = 'movement_id') AS movement_id,
    max(as_text) FILTER (field_name = 'sku') AS sku,
    max(as_text) FILTER (field_name = 'location_id') AS location_id,
    max(as_text) FILTER (field_name = 'movement_type') AS movement_type,
    (max(as_number) FILTER (field_name = 'quantity_delta'))::INTEGER AS quantity_delta,
    max(as_text) FILTER (field_name = 'shipment_id') AS shipment_id,
    max(as_text) FILTER (field_name = 'carrier') AS carrier,
    max(as_text) FILTER (field_name = 'shipment_status') AS shipment_status,
    max(as_date) FILTER (field_name = 'promised_date') AS promised_date,
    max(as_time) FILTER (field_name = 'delivered_at') AS delivered_at,
    max(as_text) FILTER (field_name = 'return_id') AS return_id,
    max(as_text) FILTER (field_name = 'return_status') AS return_status,
    max(as_text) FILTER (field_name = 'reason_code') AS reason_code,
    (max(as_number) FILTER (field_name = 'quantity'))::INTEGER AS quantity,
    max(as_number) FILTER (field_name = 'refund_amount') AS refund_amount,
    line, arrived_at, NOT bool_or(breaks_rule) AS valid
FROM payload_values
GROUP BY line, record_id, dataset, arrived_at
