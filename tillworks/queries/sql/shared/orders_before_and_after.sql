-- Each order event as the batches through 2025-04-04 leave it, and after the later ones are merged.
SELECT event_id,
    first(content ORDER BY merit) FILTER (NOT is_later) AS before,
    first(content ORDER BY ingested_at DESC, is_later DESC, merit) AS after
FROM (
    SELECT *, batch_date > '2025-04-04' AS is_later,
        struct_pack(
            event_time, ingested_at, order_id, customer_id, customer_email, store_id, order_status,
            currency, gross_amount, discount_amount, event_date
        ) AS content
    FROM all_deliveries
    WHERE dataset = 'orders' AND valid
)
GROUP BY event_id
