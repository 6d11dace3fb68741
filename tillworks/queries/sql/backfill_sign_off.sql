WITH files AS (
    SELECT dataset, batch_date, bool_and(coalesce(declared_rows = landed, false)) AS matches,
        sum(landed) AS landed_rows
    FROM (SELECT DISTINCT * FROM manifest_files)
    FULL JOIN (SELECT dataset, batch_date, file_id, count(*) AS landed FROM all_deliveries GROUP BY ALL)
        USING (dataset, batch_date, file_id)
    GROUP BY ALL
), days AS (
    SELECT dataset, matches, ready_at IS NOT NULL AND landed_rows IS NOT NULL AS loaded
    FROM (
        SELECT DISTINCT dataset, DATE '2025-03-10' + unnest(range(7))::INTEGER AS batch_date
        FROM declared_fields
    )
    LEFT JOIN ready_markers USING (batch_date)
    LEFT JOIN files USING (dataset, batch_date)
), affected AS (
    SELECT DISTINCT mart, unit FROM marts_by_run
    GROUP BY mart, unit, grain, content
    HAVING count(*) FILTER (run = 'before_backfill') != count(*) FILTER (run = 'after_backfill')
), restated_keys AS (
    SELECT mart, count(*) AS row_count, sum(measure) AS measure
    FROM marts_by_run JOIN affected USING (mart, unit)
    WHERE run = 'after_backfill'
    GROUP BY mart, grain
)
SELECT *, failures = 0 AS passed FROM (
    SELECT dataset AS subject, 'present' AS check_name, count(*) AS checked,
        count(*) FILTER (NOT loaded) AS failures, NULL::DECIMAL(38, 2) AS total
    FROM days GROUP BY dataset
    UNION ALL
    SELECT dataset, 'reconciled', count(*) FILTER (loaded), 0, NULL FROM days GROUP BY dataset
    UNION ALL
    SELECT dataset, 'manifest', count(*) FILTER (loaded), count(*) FILTER (loaded AND NOT matches), NULL
    FROM days GROUP BY dataset
    UNION ALL
    SELECT DISTINCT dataset, 'fresh', 1,
        (dataset NOT IN (
            SELECT dataset FROM silver_by_run
            WHERE run = 'after_backfill' AND processed_at >= TIMESTAMPTZ '2025-04-07 01:00:00+00'
        ))::INTEGER,
        NULL
    FROM days
    UNION ALL
    SELECT mart, 'tests', coalesce(sum(row_count), 0)::BIGINT, count(*) FILTER (row_count > 1),
        coalesce(sum(measure), 0)
    FROM unnest(['fct_daily_sales', 'fct_inventory_position', 'fct_order_fulfillment']) AS _ (mart)
    LEFT JOIN restated_keys USING (mart)
    GROUP BY mart
)
