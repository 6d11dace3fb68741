SELECT mart, dataset, days_late, event_count,
    (
        SELECT avg((batch_date - event_date <= days_late)::INTEGER) FROM silver_events
        WHERE silver_events.dataset = lateness.dataset
    ) AS share_so_far,
    days_late <= 2 OR mart = 'fct_order_fulfillment' AS refresh_sees_them
FROM (
    SELECT dataset, (batch_date - event_date)::INTEGER AS days_late, count(*) AS event_count
    FROM silver_events
    GROUP BY ALL
) AS lateness
JOIN (
    VALUES ('fct_daily_sales', 'orders'), ('fct_inventory_position', 'inventory_movements'),
        ('fct_order_fulfillment', 'orders'), ('fct_order_fulfillment', 'payments'),
        ('fct_order_fulfillment', 'shipments'), ('fct_order_fulfillment', 'returns')
) AS readers (mart, dataset) USING (dataset)
