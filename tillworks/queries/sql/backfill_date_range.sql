WITH placed AS (
    SELECT *, batch_date BETWEEN '2025-03-10' AND '2025-03-16' AS in_range,
        batch_date IN (SELECT batch_date FROM ready_markers) AS ready
    FROM all_deliveries
), loaded AS (
    SELECT dataset, batch_date, count(*) AS sent, count(*) FILTER (NOT valid) AS rejected,
        count(DISTINCT event_id) FILTER (valid) AS kept
    FROM placed WHERE in_range AND ready GROUP BY ALL
), held AS (
    SELECT dataset, event_date AS batch_date, count(*) AS held_rows
    FROM (
        SELECT * FROM placed WHERE valid AND (ready OR NOT in_range)
        QUALIFY row_number() OVER (
            PARTITION BY dataset, event_id
            ORDER BY ingested_at DESC, if(in_range, batch_date, NULL) DESC NULLS LAST, merit
        ) = 1
    )
    GROUP BY ALL
)
SELECT dataset, batch_date,
    CASE WHEN ready_at IS NULL THEN 'NOT_READY' WHEN sent IS NULL THEN 'MISSING' ELSE 'LOADED' END
        AS outcome,
    coalesce(sent, 0) AS input_rows,
    coalesce(kept, 0) AS published_rows,
    coalesce(sent - kept - rejected, 0) AS duplicate_rows,
    coalesce(rejected, 0) AS quarantined_rows,
    coalesce(held_rows, 0) AS silver_rows
FROM (
    SELECT DISTINCT dataset, DATE '2025-03-10' + unnest(range(7))::INTEGER AS batch_date
    FROM declared_fields
)
LEFT JOIN ready_markers USING (batch_date)
LEFT JOIN loaded USING (dataset, batch_date)
LEFT JOIN held USING (dataset, batch_date)
