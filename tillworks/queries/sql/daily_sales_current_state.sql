SELECT event_date AS order_date, store_id, currency, count(*) AS order_count,
    sum(gross_amount) AS gross_sales, sum(discount_amount) AS discount_amount,
    sum(gross_amount::DECIMAL(19, 2) - discount_amount) AS net_sales
FROM current_events
WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED')
GROUP BY ALL
