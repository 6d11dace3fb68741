SELECT event_date AS attempt_date, payment_method, currency, count(*) AS attempts,
    count(*) FILTER (any_capture) AS captured,
    count(*) FILTER (any_failure AND NOT any_capture) AS failed,
    count(*) FILTER (any_failure AND NOT any_capture AND paid_later) AS recovered,
    failed / attempts AS failure_rate
FROM (
    SELECT *,
        bool_or(payment_status = 'CAPTURED') OVER (PARTITION BY payment_id) AS any_capture,
        bool_or(payment_status = 'FAILED') OVER (PARTITION BY payment_id) AS any_failure,
        EXISTS (
            FROM silver_payments AS later
            WHERE later.order_id = tried.order_id AND later.payment_status = 'CAPTURED'
                AND later.event_time > tried.event_time
        ) AS paid_later
    FROM silver_payments AS tried
    QUALIFY rank() OVER (PARTITION BY payment_id ORDER BY event_time, ingested_at, event_id) = 1
)
GROUP BY event_date, payment_method, currency
