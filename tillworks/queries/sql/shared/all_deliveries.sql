-- The deliveries of all datasets, with their errors, validity and lineage.
SELECT *, len(errors) = 0 AS valid
FROM (
    SELECT * EXCLUDE (verdicts),
        list_filter(
            [
                if(event_id IS NULL, 'event_id:required', NULL),
                if(event_time IS NULL, 'event_time:required', NULL),
                if(ingested_at IS NULL, 'ingested_at:required', NULL)
            ] || verdicts,
            lambda error: error IS NOT NULL
        ) AS errors,
        timezone('UTC', event_time)::DATE AS event_date,
        1 AS contract_version,
        timezone('UTC', batch_date + INTERVAL '25 hours 15 minutes') AS processed_at
    FROM (
        FROM judged_orders
        UNION ALL BY NAME FROM judged_payments
        UNION ALL BY NAME FROM judged_movements
        UNION ALL BY NAME FROM judged_shipments
        UNION ALL BY NAME FROM judged_returns
    )
)
