WITH loaded AS (
    SELECT * FROM all_deliveries WHERE batch_date IN (SELECT batch_date FROM ready_markers)
), held AS (
    SELECT * FROM (
        SELECT 'orders' AS dataset, event_id, ingested_at, customer_email, processed_at, 0 AS turn
        FROM stored_orders
        UNION ALL
        SELECT dataset, event_id, ingested_at, NULL, TIMESTAMPTZ '2025-04-07 01:15:00+00', 1
        FROM loaded WHERE valid
    )
    QUALIFY row_number() OVER (PARTITION BY dataset, event_id ORDER BY ingested_at DESC, turn DESC) = 1
), last_two_loads AS (
    SELECT dataset, batch_date, count(*) AS sent, count(*) FILTER (NOT valid) AS rejected
    FROM loaded GROUP BY dataset, batch_date
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY batch_date DESC) <= 2
)
SELECT dataset, 'freshness' AS objective,
    (epoch_us(TIMESTAMPTZ '2025-04-07 02:00:00+00') - epoch_us(max(processed_at))) / 1e6 AS observed,
    coalesce(observed > 5400, true) AS alert
FROM (SELECT DISTINCT dataset FROM declared_fields) LEFT JOIN held USING (dataset)
GROUP BY dataset
UNION ALL
SELECT dataset, 'quarantine_rate', arg_max(rejected / sent, batch_date),
    count(*) FILTER (rejected * 200 > sent) = 2
FROM last_two_loads GROUP BY dataset
UNION ALL
SELECT 'orders', 'unhashed_customer_email', count(*), count(*) > 0
FROM held WHERE NOT regexp_full_match(customer_email, '[0-9a-f]{64}')
