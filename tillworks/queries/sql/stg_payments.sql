SELECT payment_id, order_id, payment_status, payment_method, currency, amount,
    event_time AS payment_timestamp, processed_at
FROM silver_payments
