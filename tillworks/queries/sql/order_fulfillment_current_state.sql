SELECT order_id, placed.store_id, placed.order_status,
    (placed.gross_amount::DECIMAL(19, 2) - placed.discount_amount)::DECIMAL(19, 2) AS net_amount,
    coalesce(captured, 0) AS captured_amount, coalesce(refunded, 0) AS refund_amount,
    sent.carrier, sent.shipment_status, sent.promised_date, sent.delivered_at,
    date_diff('minute', date_trunc('minute', placed_at), date_trunc('minute', sent.delivered_at))
        AS fulfillment_minutes
FROM (FROM current_events WHERE dataset = 'orders') AS placed
JOIN (SELECT order_id, min(event_time) AS placed_at FROM silver_orders GROUP BY ALL) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(amount) AS captured FROM silver_payments
    WHERE payment_status = 'CAPTURED' GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    SELECT order_id, sum(refund_amount) AS refunded FROM current_events
    WHERE return_status IN ('RECEIVED', 'REFUNDED') GROUP BY ALL
) USING (order_id)
LEFT JOIN (
    FROM silver_shipments
    QUALIFY rank() OVER (PARTITION BY order_id ORDER BY (event_time, ingested_at, event_id) DESC) = 1
) AS sent USING (order_id)
