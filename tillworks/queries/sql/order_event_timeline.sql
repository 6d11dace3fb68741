SELECT dataset, event_id, order_id, row_number() OVER steps AS step_no, event_time, business_key,
    status,
    coalesce(gross_amount::DECIMAL(19, 2) - discount_amount, amount, refund_amount)::DECIMAL(19, 2)
        AS amount,
    lag(event_time) OVER steps AS previous_event_time
FROM silver_events
WHERE dataset <> 'inventory_movements'
WINDOW steps AS (PARTITION BY order_id ORDER BY event_time, dataset, event_id)
