SELECT * EXCLUDE (turn, batch_date, merit) FROM (
    SELECT *, 0 AS turn, NULL::DATE AS batch_date, 0 AS merit FROM stored_orders
    UNION ALL
    SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id,
        order_status, currency, gross_amount, discount_amount, event_date, source_system,
        contract_version, processed_at, if(batch_date = '2025-04-06', 1, 2), batch_date, merit
    FROM all_deliveries JOIN ready_markers USING (batch_date)
    WHERE dataset = 'orders' AND valid AND batch_date BETWEEN '2025-03-03' AND '2025-04-06'
)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ingested_at DESC, turn DESC, batch_date DESC, merit
) = 1
