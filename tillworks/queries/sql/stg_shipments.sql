SELECT shipment_id, order_id, carrier, shipment_status, promised_date, delivered_at,
    event_time AS shipment_created_at, processed_at, event_id AS shipment_event_id
FROM silver_shipments
