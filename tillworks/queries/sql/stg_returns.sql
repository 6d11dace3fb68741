SELECT return_id, order_id, sku, return_status, reason_code, quantity, refund_amount,
    event_time AS return_timestamp, processed_at
FROM silver_returns
