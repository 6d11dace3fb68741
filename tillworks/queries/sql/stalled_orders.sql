SELECT order_id, paid.store_id, paid.event_time AS paid_at,
    (epoch_us(TIMESTAMPTZ '2025-04-07 00:00:00+00') - epoch_us(paid.event_time)) // 3600000000
        AS age_hours,
    count(DISTINCT sent.shipment_id) AS shipment_count,
    last(sent.shipment_status ORDER BY sent.event_time, sent.ingested_at, sent.event_id)
        AS last_shipment_status
FROM current_events AS paid LEFT JOIN silver_shipments AS sent USING (order_id)
WHERE paid.order_status = 'PAID' AND paid.event_time < TIMESTAMPTZ '2025-04-04 00:00:00+00'
GROUP BY ALL
HAVING count(*) FILTER (sent.shipment_status = 'DELIVERED') = 0
