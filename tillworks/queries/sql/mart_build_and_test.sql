WITH checked AS (
    SELECT 'stg_orders' AS model, [order_id] AS grain, 'unique_order_id' AS grain_test,
        MAP {
            'order_id': order_id IS NULL,
            'customer_email_hash': customer_email IS NULL,
            'net_amount': gross_amount IS NULL OR discount_amount IS NULL
        } AS nulls
    FROM silver_orders
    UNION ALL
    SELECT 'fct_daily_sales', [order_date::TEXT, store_id, currency], 'grain',
        MAP {'net_sales': net_sales IS NULL}
    FROM sales_by_run WHERE run = 'full'
    UNION ALL
    SELECT 'fct_order_fulfillment', [order_id], 'unique_order_id', MAP {'order_id': order_id IS NULL}
    FROM fulfillment_by_run WHERE run = 'full'
    UNION ALL
    SELECT 'fct_inventory_position', [movement_date::TEXT, location_id, sku], 'grain',
        MAP {'net_quantity_change': net_quantity_change IS NULL}
    FROM inventory_by_run WHERE run = 'full'
)
SELECT model, test_name, count(grain) AS model_rows,
    count(*) FILTER (nulls[replace(test_name, 'not_null_', '')])
        + count(DISTINCT grain) FILTER (test_name = grain_test AND holders > 1) AS failures,
    failures = 0 AS passed
FROM (
    VALUES
        ('stg_orders', 'not_null_order_id'),
        ('stg_orders', 'unique_order_id'),
        ('stg_orders', 'not_null_customer_email_hash'),
        ('stg_orders', 'not_null_net_amount'),
        ('fct_daily_sales', 'not_null_net_sales'),
        ('fct_daily_sales', 'grain'),
        ('fct_order_fulfillment', 'not_null_order_id'),
        ('fct_order_fulfillment', 'unique_order_id'),
        ('fct_inventory_position', 'not_null_net_quantity_change'),
        ('fct_inventory_position', 'grain')
) AS tests (model, test_name)
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY model, grain) AS holders FROM checked) USING (model)
GROUP BY model, test_name
