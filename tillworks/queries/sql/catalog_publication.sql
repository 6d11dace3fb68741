WITH stages (stage, run) AS (
    VALUES ('built', 'earlier'), ('loaded', 'caught_up'), ('refreshed', 'caught_up')
), held AS (
    SELECT stage, unnest(['silver.', 'staging.stg_']) || dataset AS relation,
        coalesce(gross_amount, amount, quantity_delta, refund_amount) AS measure
    FROM silver_by_run JOIN stages USING (run)
    UNION ALL
    SELECT stage, 'analytics.' || mart, measure
    FROM marts_by_run, (SELECT stage FROM stages)
    WHERE run = 'earlier'
        OR (stage = 'refreshed' AND run = 'caught_up' AND moment >= TIMESTAMPTZ '2025-04-04 02:00:00+00')
    QUALIFY rank() OVER (PARTITION BY stage, mart, grain ORDER BY run = 'caught_up' DESC) = 1
)
SELECT stage, relation, count(*) AS row_count,
    if(relation LIKE '%shipments', NULL, coalesce(sum(measure), 0)) AS total
FROM held
GROUP BY stage, relation
