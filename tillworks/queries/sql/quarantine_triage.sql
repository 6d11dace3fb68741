SELECT dataset, source_system, contract_version, dq_error,
    count(*) AS failed_rows,
    count(DISTINCT event_id) AS failed_events,
    count(*) FILTER (len(errors) = 1) AS sole_error_rows,
    min(batch_date) AS first_batch,
    max(batch_date) AS last_batch,
    first(batch_date ORDER BY in_batch DESC, batch_date) AS worst_batch
FROM (
    SELECT *, count(*) OVER (PARTITION BY dataset, dq_error, batch_date) AS in_batch
    FROM (SELECT *, unnest(errors) AS dq_error FROM all_deliveries)
)
GROUP BY ALL
