WITH arrivals AS (
    SELECT * EXCLUDE (source_system, contract_version, processed_at), 0 AS turn, 0 AS merit
    FROM stored_orders
    UNION ALL
    SELECT event_id, event_time, ingested_at, order_id, customer_id, customer_email, store_id,
        order_status, currency, gross_amount, discount_amount, event_date,
        if(batch_date < '2025-03-18', 1, 2), merit
    FROM all_deliveries
    WHERE dataset = 'orders' AND valid
), version_1 AS (
    SELECT * EXCLUDE (turn, merit) FROM arrivals WHERE turn < 2
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, turn DESC, merit) = 1
), version_2 AS (
    SELECT * EXCLUDE (turn, merit) FROM arrivals
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at DESC, turn DESC, merit) = 1
)
SELECT version_1.*, version_1 IS DISTINCT FROM version_2 AS restored
FROM version_1 JOIN version_2 ON version_1.event_id = version_2.event_id
