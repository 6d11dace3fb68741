SELECT paid.event_id, paid.order_id, paid.payment_status, paid.amount, paid.event_time,
    seen.event_id AS order_event_id, seen.event_time AS order_event_time, seen.order_status
FROM silver_payments AS paid
LEFT JOIN silver_orders AS seen
    ON seen.order_id = paid.order_id AND seen.event_time <= paid.event_time
QUALIFY row_number() OVER (
    PARTITION BY paid.event_id ORDER BY (seen.event_time, seen.ingested_at, seen.event_id) DESC
) = 1
