SELECT run, order_id, store_id, order_status,
    (gross_amount::DECIMAL(19, 2) - discount_amount)::DECIMAL(19, 2) AS net_amount,
    coalesce(history.captured, 0) AS captured_amount,
    coalesce(history.refunded, 0) AS refund_amount,
    history.shipment.carrier AS carrier,
    history.shipment.shipment_status AS shipment_status,
    history.shipment.promised_date AS promised_date,
    history.shipment.delivered_at AS delivered_at,
    date_diff('minute', date_trunc('minute', event_time), date_trunc('minute', history.shipment.delivered_at))
        AS fulfillment_minutes,
    history.changed
FROM silver_by_run
JOIN (
    SELECT run, order_id,
        sum(amount) FILTER (payment_status = 'CAPTURED') AS captured,
        sum(refund_amount) FILTER (return_status IN ('RECEIVED', 'REFUNDED')) AS refunded,
        last(
            struct_pack(carrier, shipment_status, promised_date, delivered_at)
            ORDER BY processed_at, event_time, shipment_id, event_id
        ) FILTER (dataset = 'shipments') AS shipment,
        max(processed_at) >= TIMESTAMPTZ '2025-04-04 02:00:00+00' AS changed
    FROM silver_by_run
    GROUP BY run, order_id
) AS history USING (run, order_id)
WHERE dataset = 'orders'
