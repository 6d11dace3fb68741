WITH placed AS (
    SELECT *, batch_date IN (SELECT batch_date FROM ready_markers) AS ready FROM all_deliveries
), compared AS (
    SELECT *, max(ingested_at) FILTER (valid AND ready) OVER (PARTITION BY dataset, event_id) AS held
    FROM placed
)
SELECT dataset, batch_date::TEXT AS load_id,
    count(DISTINCT event_id) FILTER (valid) AS valid_events,
    count(DISTINCT event_id) FILTER (valid AND held IS NULL) AS missing_events,
    count(DISTINCT event_id) FILTER (valid AND held < ingested_at) AS outdated_events,
    count(*) FILTER (NOT valid) AS invalid_rows,
    count(*) FILTER (NOT valid AND ready) AS quarantined_rows,
    missing_events = 0 AND outdated_events = 0 AND invalid_rows = quarantined_rows AS complete
FROM compared
GROUP BY dataset, batch_date
