WITH days (run_day, run, refreshed_at) AS (
    VALUES (DATE '2025-04-05', 'one_day_on', TIMESTAMPTZ '2025-04-06 02:00:00+00'),
        (DATE '2025-04-06', 'two_days_on', TIMESTAMPTZ '2025-04-07 02:00:00+00')
), tables AS (
    SELECT DISTINCT run_day, refreshed_at, dataset,
        dataset = 'orders' AND run_day = '2025-04-05' AS held, if(held, 'earlier', days.run) AS run
    FROM days, declared_fields
), silver AS (
    SELECT run_day, dataset, held, count(event_id) AS rows_after,
        held OR count(*) FILTER (processed_at >= refreshed_at - INTERVAL 90 MINUTES) > 0 AS fresh
    FROM tables LEFT JOIN silver_by_run USING (run, dataset)
    GROUP BY run_day, dataset, held
), refreshes AS (
    SELECT * FROM days
    WHERE run_day IN (SELECT batch_date FROM ready_markers)
        AND run_day NOT IN (SELECT run_day FROM silver WHERE NOT fresh)
), written AS (
    SELECT mart, grain, measure, DATE '2025-04-04' AS written_on FROM marts_by_run WHERE run = 'earlier'
    UNION ALL
    SELECT mart, grain, measure, run_day FROM marts_by_run JOIN refreshes USING (run)
    WHERE if(
        mart = 'fct_inventory_position',
        moment >= refreshed_at - INTERVAL 3 DAYS,
        run_day = '2025-04-06' AND moment >= refreshed_at - INTERVAL 4 DAYS
    )
), visible AS (
    SELECT run_day, mart, measure, true AS is_row FROM written JOIN days ON written_on <= run_day
    QUALIFY rank() OVER (PARTITION BY run_day, mart, grain ORDER BY written_on DESC) = 1
)
SELECT run_day, 'silver_' || dataset AS table_name, held, rows_after, NULL::DECIMAL(38, 2) AS total_after
FROM silver
UNION ALL
SELECT run_day, 'quarantine_' || dataset, held,
    count(*) FILTER (NOT held AND NOT valid AND batch_date BETWEEN '2025-04-05' AND run_day), NULL
FROM tables LEFT JOIN (FROM all_deliveries JOIN ready_markers USING (batch_date)) USING (dataset)
GROUP BY run_day, dataset, held
UNION ALL
SELECT run_day, mart, run_day = '2025-04-05' AND mart != 'fct_inventory_position', count(is_row),
    coalesce(sum(measure), 0)
FROM (
    SELECT run_day, unnest(['fct_daily_sales', 'fct_inventory_position', 'fct_order_fulfillment']) AS mart
    FROM days
)
LEFT JOIN visible USING (run_day, mart)
GROUP BY run_day, mart
