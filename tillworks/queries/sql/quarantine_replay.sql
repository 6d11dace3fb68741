WITH replayed AS (
    SELECT *,
        len(errors) = coalesce(order_status = 'ON_HOLD', false)::INTEGER
            + coalesce(currency = 'CAD', false)::INTEGER AS valid_now
    FROM all_deliveries
    WHERE dataset = 'orders' AND event_id IS NOT NULL
    QUALIFY NOT bool_and(valid) OVER (PARTITION BY event_id)
)
SELECT event_id,
    CASE
        WHEN NOT bool_or(valid_now) THEN 'STILL_INVALID'
        WHEN NOT bool_or(valid) THEN 'INSERTED'
        WHEN min(merit) FILTER (valid_now) < min(merit) FILTER (valid) THEN 'UPDATED'
        ELSE 'UNCHANGED'
    END AS outcome,
    arg_min(ingested_at, merit) FILTER (valid_now) AS ingested_at,
    arg_min(order_status, merit) FILTER (valid_now) AS order_status,
    arg_min(currency, merit) FILTER (valid_now) AS currency,
    count(*) FILTER (NOT valid_now) AS invalid_rows_left
FROM replayed
GROUP BY event_id
