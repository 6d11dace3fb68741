-- The sales mart as built two nights earlier and then refreshed.
SELECT order_date, store_id, currency, order_count, gross_sales, discount_amount, net_sales,
    if(run = 'full', TIMESTAMPTZ '2025-04-07 02:00:00+00', TIMESTAMPTZ '2025-04-05 02:00:00+00')
        AS refreshed_at,
    if(run = 'full', customer_count, NULL) AS customer_count
FROM sales_by_run
WHERE run = 'earlier' OR (run = 'full' AND order_date >= '2025-04-04')
QUALIFY rank() OVER (PARTITION BY order_date, store_id, currency ORDER BY run = 'full' DESC) = 1
