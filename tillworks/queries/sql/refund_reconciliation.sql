SELECT order_id, count(return_id) AS return_count,
    count(return_id) FILTER (refund_amount IS NULL) AS unpriced_returns,
    coalesce(sum(refund_amount), 0) AS owed_amount,
    count(payment_id) AS refund_count, coalesce(sum(amount), 0) AS paid_amount,
    CASE
        WHEN return_count = 0 THEN 'NO_RETURN'
        WHEN refund_count = 0 THEN 'NOT_PAID'
        WHEN unpriced_returns > 0 THEN 'UNPRICED'
        WHEN owed_amount = paid_amount THEN 'MATCHED'
        ELSE 'AMOUNT_DIFFERS'
    END AS verdict
FROM (
    FROM current_events WHERE return_status IN ('RECEIVED', 'REFUNDED')
    UNION ALL
    FROM silver_payments WHERE payment_status = 'REFUNDED'
)
GROUP BY order_id
