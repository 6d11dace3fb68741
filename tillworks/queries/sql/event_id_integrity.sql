SELECT dataset, event_id, count(*) AS deliveries, count(DISTINCT content) AS versions,
    count(DISTINCT batch_date) AS batches,
    CASE
        WHEN min(business_key) <> max(business_key) THEN 'ID_REUSED'
        WHEN bool_or(tied) THEN 'SEQUENCE_TIE'
        WHEN count(DISTINCT content) > 1 THEN 'CORRECTED'
        ELSE 'REDELIVERED'
    END AS finding
FROM (
    SELECT dataset, event_id, business_key, batch_date,
        struct_pack(*columns(* EXCLUDE (ingested_at, batch_date, file_id, merit, processed_at)))
            AS content,
        merit > min(merit) OVER (PARTITION BY dataset, event_id, ingested_at) AS tied
    FROM all_deliveries WHERE valid
)
GROUP BY dataset, event_id
HAVING count(*) > 1
