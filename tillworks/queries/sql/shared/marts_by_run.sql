-- The rows of all three marts. A refresh takes those whose `moment` lies in its look-back.
SELECT 'fct_daily_sales' AS mart, run, order_date::TEXT AS unit,
    [order_date::TEXT, store_id, currency] AS grain, net_sales AS measure,
    timezone('UTC', order_date + INTERVAL 2 HOURS) AS moment,
    to_json((order_count, gross_sales, discount_amount)) AS content
FROM sales_by_run
UNION ALL
SELECT 'fct_inventory_position', run, movement_date::TEXT, [movement_date::TEXT, location_id, sku],
    net_quantity_change, timezone('UTC', movement_date + INTERVAL 2 HOURS),
    to_json((net_quantity_change, movement_count))
FROM inventory_by_run
UNION ALL
SELECT 'fct_order_fulfillment', run, order_id, [order_id], captured_amount, last_processed_at,
    to_json((
        store_id, order_status, net_amount::TEXT, captured_amount, refund_amount, carrier,
        shipment_status, promised_date, delivered_at, fulfillment_minutes
    ))
FROM fulfillment_by_run
JOIN (
    SELECT run, order_id, max(processed_at) AS last_processed_at FROM silver_by_run GROUP BY ALL
) USING (run, order_id)
