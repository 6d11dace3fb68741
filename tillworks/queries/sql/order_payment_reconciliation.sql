SELECT *, captured_amount - net_amount AS difference,
    CASE
        WHEN capture_count = 0 THEN 'NO_CAPTURE'
        WHEN foreign_captures > 0 THEN 'CURRENCY_MISMATCH'
        WHEN captured_amount < net_amount THEN 'UNDERPAID'
        WHEN captured_amount > net_amount THEN 'OVERPAID'
        ELSE 'MATCHED'
    END AS verdict
FROM (
    SELECT order_id, sold.store_id, sold.currency,
        (sold.gross_amount::DECIMAL(19, 2) - sold.discount_amount)::DECIMAL(19, 2) AS net_amount,
        count(paid.event_id) AS capture_count,
        count(*) FILTER (paid.currency <> sold.currency) AS foreign_captures,
        coalesce(sum(paid.amount) FILTER (paid.currency = sold.currency), 0) AS captured_amount
    FROM current_events AS sold
    LEFT JOIN (FROM silver_payments WHERE payment_status = 'CAPTURED') AS paid USING (order_id)
    WHERE sold.order_status IN ('PAID', 'FULFILLED', 'RETURNED')
    GROUP BY ALL
)
