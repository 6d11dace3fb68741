WITH booked AS (
    SELECT location_id, sku, event_time, row_number() OVER moves AS step,
        sum(quantity_delta) OVER moves AS balance, lead(event_time) OVER moves AS next_time
    FROM silver_movements
    WINDOW moves AS (PARTITION BY location_id, sku ORDER BY event_time, ingested_at, event_id)
)
SELECT location_id, sku,
    row_number() OVER (PARTITION BY location_id, sku ORDER BY island) AS spell_no,
    min(event_time) AS started_at, last(next_time ORDER BY step) AS ended_at,
    min(balance)::BIGINT AS lowest_balance, count(*) AS movement_count
FROM (
    SELECT *, step - row_number() OVER (PARTITION BY location_id, sku ORDER BY step) AS island
    FROM booked WHERE balance < 0
)
GROUP BY location_id, sku, island
