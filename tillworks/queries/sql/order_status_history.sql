SELECT order_id, row_number() OVER periods AS period_no, order_status, valid_from,
    lead(valid_from) OVER periods AS valid_to, lead(valid_from) OVER periods IS NULL AS is_current,
    event_count
FROM (
    SELECT order_id, order_status, min(step) AS first_step, min(event_time) AS valid_from,
        count(*) AS event_count
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY order_id ORDER BY event_time, ingested_at, event_id) AS step,
            rank() OVER (
                PARTITION BY order_id, order_status ORDER BY event_time, ingested_at, event_id
            ) AS step_in_status
        FROM silver_orders
    )
    GROUP BY order_id, order_status, step - step_in_status
)
WINDOW periods AS (PARTITION BY order_id ORDER BY first_step)
