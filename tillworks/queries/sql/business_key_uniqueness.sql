SELECT dataset, business_key, count(*) AS row_count, count(DISTINCT status) AS status_count,
    row_count > status_count AS repeats_status,
    min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM silver_events
GROUP BY dataset, business_key
HAVING count(*) > 1
