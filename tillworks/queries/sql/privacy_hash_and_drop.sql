SELECT * FROM (
    SELECT event_id, event_time, ingested_at, order_id,
        sha256(lower(trim(customer_id, ' '))) AS customer_id,
        store_id, order_status, currency, gross_amount, discount_amount, event_date
    FROM all_deliveries
    WHERE dataset = 'orders' AND valid
)
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY (ingested_at, event_time, order_id, customer_id, store_id, order_status, currency,
        gross_amount, discount_amount) DESC
) = 1
