SELECT event_id, event_time, ingested_at, shipment_id, order_id, carrier, shipment_status,
    promised_date, delivered_at, count(*) OVER (PARTITION BY event_id) AS deliveries
FROM all_deliveries WHERE dataset = 'shipments' AND valid
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY merit) = 1
