SELECT notice.order_id, notice.event_time AS paid_at, count(payment_id) AS capture_count,
    min(capture.event_time) AS first_capture_at, count(payment_id) > 0 AS confirmed
FROM (
    SELECT DISTINCT order_id, event_time FROM all_deliveries WHERE valid AND order_status = 'PAID'
) AS notice
LEFT JOIN (
    SELECT DISTINCT payment_id, order_id, event_time FROM all_deliveries
    WHERE valid AND payment_status = 'CAPTURED'
) AS capture
    ON capture.order_id = notice.order_id
    AND abs(epoch_us(capture.event_time) - epoch_us(notice.event_time)) <= 1800000000
GROUP BY ALL
