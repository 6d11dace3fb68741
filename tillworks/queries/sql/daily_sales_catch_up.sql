SELECT event_date AS order_date, store_id, currency, count(DISTINCT order_id) AS order_count,
    sum(gross_amount) AS gross_sales, sum(discount_amount) AS discount_amount,
    sum(gross_amount) - sum(discount_amount) AS net_sales,
    if(
        EXISTS (
            FROM orders_before_and_after
            WHERE before IS DISTINCT FROM after
                AND sold.event_date IN (before.event_date, after.event_date)
        ),
        TIMESTAMPTZ '2025-04-07 02:00:00+00',
        TIMESTAMPTZ '2025-04-05 02:00:00+00'
    ) AS refreshed_at
FROM (SELECT unnest(after) FROM orders_before_and_after) AS sold
WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED')
GROUP BY event_date, store_id, currency
