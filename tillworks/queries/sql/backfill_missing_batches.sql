SELECT dataset, batch_date,
    CASE
        WHEN landed IS NULL AND ready_at IS NULL THEN 'NO_DATA_NO_MARKER'
        WHEN landed IS NULL THEN 'NO_DATA'
        ELSE 'NO_MARKER'
    END AS problem,
    coalesce(landed, 0) AS landed_rows, coalesce(listed, 0) AS listed_files
FROM (
    SELECT DISTINCT dataset, DATE '2025-03-01' + unnest(range(39))::INTEGER AS batch_date
    FROM declared_fields
)
LEFT JOIN ready_markers USING (batch_date)
LEFT JOIN (SELECT dataset, batch_date, count(*) AS landed FROM all_deliveries GROUP BY ALL)
    USING (dataset, batch_date)
LEFT JOIN (SELECT dataset, batch_date, count(DISTINCT file_id) AS listed FROM manifest_files GROUP BY ALL)
    USING (dataset, batch_date)
WHERE landed IS NULL OR ready_at IS NULL
