-- Every shipment delivery with its errors. `merit` ranks an event's deliveries, the best first.
SELECT *, 'shipments' AS dataset, 'fulfillment-service' AS source_system,
    shipment_id AS business_key, shipment_status AS status,
    [
        if(shipment_id IS NULL, 'shipment_id:required', NULL),
        if(order_id IS NULL, 'order_id:required', NULL),
        if(carrier IS NULL, 'carrier:required', NULL),
        if(shipment_status IS NULL, 'shipment_status:required', NULL),
        if(shipment_status NOT IN ('CREATED', 'DISPATCHED', 'IN_TRANSIT', 'DELIVERED', 'LOST'),
            'shipment_status:unsupported_value', NULL)
    ] AS verdicts,
    dense_rank() OVER (
        PARTITION BY event_id
        ORDER BY ingested_at DESC, event_time DESC, shipment_id DESC, order_id DESC, carrier DESC,
            shipment_status DESC, promised_date DESC NULLS LAST, delivered_at DESC NULLS LAST
    ) AS merit
FROM bronze_shipments
