WITH incoming AS (
    SELECT event_id, batch_date, ingested_at, event_date FROM all_deliveries
    WHERE dataset = 'orders' AND valid
    QUALIFY row_number() OVER (PARTITION BY event_id, batch_date ORDER BY merit) = 1
), met AS (
    SELECT incoming.*, held.ingested_at AS held_at, held.event_date AS held_date
    FROM incoming
    LEFT JOIN (
        FROM incoming
        UNION ALL
        SELECT event_id, '-infinity'::DATE, ingested_at, event_date FROM stored_orders
    ) AS held ON held.event_id = incoming.event_id AND held.batch_date < incoming.batch_date
    QUALIFY row_number() OVER (
        PARTITION BY incoming.event_id, incoming.batch_date
        ORDER BY held.ingested_at DESC, held.batch_date DESC
    ) = 1
), actions AS (
    SELECT batch_date, count(event_id) AS incoming_rows,
        count(event_id) FILTER (held_at IS NULL) AS inserted,
        count(*) FILTER (ingested_at >= held_at) AS updated,
        count(*) FILTER (ingested_at < held_at) AS ignored,
        count(*) FILTER (ingested_at >= held_at AND event_date <> held_date) AS moved
    FROM (SELECT DISTINCT batch_date FROM bronze_orders) LEFT JOIN met USING (batch_date)
    GROUP BY batch_date
)
SELECT *,
    ((SELECT count(*) FROM stored_orders) + sum(inserted) OVER (ORDER BY batch_date))::BIGINT
        AS table_rows
FROM actions
