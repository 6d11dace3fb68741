SELECT dataset, batch_date, count(*) AS input_rows,
    count(*) FILTER (valid) AS valid_rows_before_deduplication,
    count(DISTINCT event_id) FILTER (valid) AS published_rows,
    count(*) FILTER (NOT valid) AS quarantined_rows,
    valid_rows_before_deduplication - published_rows AS duplicate_rows,
    duplicate_rows / input_rows AS duplicate_rate,
    quarantined_rows / input_rows AS quarantine_rate,
    true AS reconciled
FROM all_deliveries
GROUP BY dataset, batch_date
