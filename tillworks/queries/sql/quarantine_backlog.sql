WITH rejected AS (
    SELECT *, max(ingested_at) FILTER (valid) OVER (PARTITION BY dataset, event_id) AS held
    FROM all_deliveries
    QUALIFY NOT valid
), loads AS (
    SELECT dataset, batch_date::TEXT AS load_id, count(*) AS rejected_rows,
        count(*) FILTER (event_id IS NULL) AS unidentified_rows,
        count(DISTINCT event_id) AS rejected_events,
        count(DISTINCT event_id) FILTER (held IS NULL OR held < ingested_at) AS open_events
    FROM rejected
    GROUP BY dataset, batch_date
)
SELECT *, (sum(open_events) OVER (PARTITION BY dataset ORDER BY load_id))::BIGINT AS open_so_far,
    open_so_far > 100 AS needs_attention
FROM loads
