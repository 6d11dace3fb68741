-- Each dataset's fields in declared order, with their kinds and rules.
SELECT dataset, field_name, place,
    field_name NOT IN ('customer_email', 'promised_date', 'delivered_at', 'refund_amount')
        AS is_required,
    CASE
        WHEN field_name IN ('event_time', 'ingested_at', 'delivered_at') THEN 'timestamp'
        WHEN field_name = 'promised_date' THEN 'date'
        WHEN field_name LIKE '%amount' THEN 'money'
        WHEN field_name LIKE 'quantity%' THEN 'int'
        ELSE 'text'
    END AS kind,
    CASE WHEN field_name LIKE '%amount' THEN 0 WHEN field_name = 'quantity' THEN 1 END AS minimum,
    CASE field_name
        WHEN 'currency' THEN ['INR', 'USD', 'GBP', 'EUR']
        WHEN 'order_status' THEN ['CREATED', 'PAID', 'FULFILLED', 'CANCELLED', 'RETURNED']
        WHEN 'payment_status' THEN ['AUTHORIZED', 'CAPTURED', 'FAILED', 'REFUNDED']
        WHEN 'payment_method' THEN ['CARD', 'UPI', 'WALLET', 'BANK_TRANSFER', 'COD']
        WHEN 'movement_type'
            THEN ['RECEIPT', 'SALE', 'RETURN', 'ADJUSTMENT', 'TRANSFER_IN', 'TRANSFER_OUT']
        WHEN 'shipment_status' THEN ['CREATED', 'DISPATCHED', 'IN_TRANSIT', 'DELIVERED', 'LOST']
        WHEN 'return_status' THEN ['REQUESTED', 'APPROVED', 'RECEIVED', 'REJECTED', 'REFUNDED']
    END AS allowed
FROM (
    VALUES
        ('orders', ['order_id', 'customer_id', 'customer_email', 'store_id', 'order_status',
            'currency', 'gross_amount', 'discount_amount']),
        ('payments', ['payment_id', 'order_id', 'payment_status', 'payment_method', 'currency',
            'amount']),
        ('inventory_movements', ['movement_id', 'sku', 'location_id', 'movement_type',
            'quantity_delta']),
        ('shipments', ['shipment_id', 'order_id', 'carrier', 'shipment_status', 'promised_date',
            'delivered_at']),
        ('returns', ['return_id', 'order_id', 'sku', 'return_status', 'reason_code', 'quantity',
            'refund_amount'])
) AS contracts (dataset, own_fields),
    unnest(['event_id', 'event_time', 'ingested_at'] || own_fields)
        WITH ORDINALITY AS listed (field_name, place)
