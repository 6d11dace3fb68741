WITH gate AS (
    SELECT count(DISTINCT dataset) = 5 AS is_fresh
    FROM silver_by_run
    WHERE run = 'after_day' AND processed_at >= TIMESTAMPTZ '2025-04-07 00:30:00+00'
), mart_rows AS (
    SELECT *, rank() OVER (PARTITION BY table_name, grain ORDER BY run = 'after_day' DESC) = 1 AS stays
    FROM (
        SELECT 'fct_daily_sales' AS table_name, run, [order_date::TEXT, store_id, currency] AS grain,
            net_sales AS measure, order_date >= '2025-04-04' AS recent
        FROM sales_by_run
        UNION ALL
        SELECT 'fct_inventory_position', run, [movement_date::TEXT, location_id, sku],
            net_quantity_change, movement_date >= '2025-04-04'
        FROM inventory_by_run
        UNION ALL
        SELECT 'fct_order_fulfillment', run, [order_id], captured_amount, changed
        FROM fulfillment_by_run
    )
    WHERE run = 'before_day' OR (run = 'after_day' AND recent AND (SELECT is_fresh FROM gate))
), datasets AS (
    SELECT DISTINCT dataset FROM declared_fields
)
SELECT table_name, count(*) FILTER (run = 'before_day') AS rows_before,
    count(*) FILTER (stays) AS rows_after, coalesce(sum(measure) FILTER (stays), 0) AS total_after
FROM unnest(['fct_daily_sales', 'fct_inventory_position', 'fct_order_fulfillment']) AS _ (table_name)
LEFT JOIN mart_rows USING (table_name)
GROUP BY table_name
UNION ALL
SELECT 'silver_' || dataset, count(*) FILTER (run = 'before_day'),
    count(*) FILTER (run = 'after_day'), NULL
FROM datasets LEFT JOIN silver_by_run USING (dataset)
GROUP BY dataset
UNION ALL
SELECT 'quarantine_' || dataset, 0, count(*) FILTER (NOT valid AND batch_date = '2025-04-06'), NULL
FROM datasets LEFT JOIN (FROM all_deliveries JOIN ready_markers USING (batch_date)) USING (dataset)
GROUP BY dataset
