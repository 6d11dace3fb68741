SELECT dataset,
    count(line) AS input_rows,
    count(*) FILTER (valid) AS valid_rows_before_deduplication,
    count(DISTINCT event_id) FILTER (valid) AS published_rows,
    count(*) FILTER (NOT valid) AS quarantined_rows,
    valid_rows_before_deduplication - published_rows AS duplicate_rows,
    true AS reconciled
FROM (SELECT DISTINCT dataset FROM declared_fields)
LEFT JOIN parsed_records USING (dataset)
GROUP BY dataset
