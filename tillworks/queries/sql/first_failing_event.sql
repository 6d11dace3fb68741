SELECT dataset, dq_error, event_id, event_time, ingested_at, batch_date, file_id
FROM (SELECT *, unnest(errors) AS dq_error FROM all_deliveries)
QUALIFY row_number() OVER (
    PARTITION BY dataset, dq_error
    ORDER BY event_time NULLS LAST, ingested_at NULLS LAST, event_id NULLS LAST, batch_date, file_id
) = 1
