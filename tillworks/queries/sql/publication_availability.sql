SELECT dataset, date_trunc('month', day)::DATE AS month, count(*) AS scheduled_days,
    count(*) FILTER (outcome = 'missing') AS missing_days,
    count(*) FILTER (outcome = 'late') AS late_days,
    avg((outcome = 'in time')::INTEGER) AS availability,
    availability >= 0.999 AS objective_met
FROM (
    SELECT dataset, day,
        CASE
            WHEN ready_at IS NULL OR NOT EXISTS (
                FROM all_deliveries AS sent
                WHERE valid AND sent.dataset = schedule.dataset AND sent.batch_date = day
            ) THEN 'missing'
            WHEN ready_at > timezone('UTC', day + INTERVAL 27 HOURS) THEN 'late'
            ELSE 'in time'
        END AS outcome
    FROM (
        SELECT DISTINCT dataset, DATE '2025-03-03' + unnest(range(35))::INTEGER AS day
        FROM declared_fields
    ) AS schedule
    LEFT JOIN ready_markers ON batch_date = day
)
GROUP BY dataset, month
