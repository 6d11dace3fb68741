SELECT dataset, batch_date, count(*) AS row_count, count(DISTINCT file_id) AS file_count,
    count(*) FILTER (event_date < batch_date) AS earlier_day_rows, ready_at,
    ready_at > timezone('UTC', batch_date + INTERVAL 27 HOURS) AS missed_deadline
FROM all_deliveries JOIN ready_markers USING (batch_date)
GROUP BY ALL
