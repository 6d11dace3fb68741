SELECT run, event_date AS order_date, store_id, currency,
    count(DISTINCT order_id) AS order_count,
    sum(gross_amount) AS gross_sales,
    sum(discount_amount) AS discount_amount,
    sum(gross_amount::DECIMAL(19, 2) - discount_amount) AS net_sales,
    count(DISTINCT customer_id) AS customer_count
FROM silver_by_run
WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED')
GROUP BY ALL
