SELECT order_id, customer_id, customer_email AS customer_email_hash, store_id, order_status,
    currency, gross_amount, discount_amount,
    (gross_amount::DECIMAL(19, 2) - discount_amount)::DECIMAL(19, 2) AS net_amount,
    event_time AS order_timestamp, event_date AS order_date, ingested_at, processed_at
FROM silver_orders
