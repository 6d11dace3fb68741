SELECT event_id, if(before IS NULL, 'INSERTED', 'UPDATED') AS change,
    list_filter(
        struct_keys(after),
        lambda name: before IS NOT NULL AND name != 'event_date'
            AND (to_json(before) ->> name) IS DISTINCT FROM (to_json(after) ->> name)
    ) AS changed_fields,
    before.event_date AS old_event_date, after.event_date AS new_event_date
FROM (
    SELECT event_id,
        first(content ORDER BY ingested_at DESC, turn DESC, merit) FILTER (turn < 2) AS before,
        first(content ORDER BY ingested_at DESC, turn DESC, merit) AS after
    FROM (
        SELECT *, struct_pack(
            event_time, ingested_at, order_id, customer_id, customer_email, store_id, order_status,
            currency, gross_amount := gross_amount::TEXT, discount_amount := discount_amount::TEXT,
            event_date
        ) AS content
        FROM (
            SELECT *, 0 AS turn FROM stored_orders
            UNION ALL BY NAME
            SELECT *, if(batch_date < '2025-03-18', 1, 2) AS turn
            FROM all_deliveries
            WHERE dataset = 'orders' AND valid
        )
    )
    GROUP BY event_id
)
WHERE before IS DISTINCT FROM after
