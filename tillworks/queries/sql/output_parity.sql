SELECT event_date,
    count(*) FILTER (in_baseline) AS baseline_rows,
    count(*) FILTER (in_candidate) AS candidate_rows,
    coalesce(sum(quantity_delta) FILTER (in_baseline), 0)::BIGINT AS baseline_quantity,
    coalesce(sum(quantity_delta) FILTER (in_candidate), 0)::BIGINT AS candidate_quantity,
    count(*) FILTER (NOT valid) AS baseline_quarantined,
    count(*) FILTER (NOT valid) AS candidate_quarantined,
    count(*) FILTER (in_baseline AND differs) AS only_in_baseline,
    count(*) FILTER (in_candidate AND differs) AS only_in_candidate,
    only_in_baseline + only_in_candidate = 0 AND baseline_rows = candidate_rows
        AND baseline_quantity = candidate_quantity AS accepted
FROM (
    SELECT *, valid AND row_number() OVER at_once = 1 AS in_baseline,
        valid AND row_number() OVER by_week = 1 AS in_candidate,
        first_value(merit) OVER at_once <> first_value(merit) OVER by_week AS differs
    FROM all_deliveries
    WHERE dataset = 'inventory_movements'
    WINDOW at_once AS (PARTITION BY valid, event_id ORDER BY merit),
        by_week AS (
            PARTITION BY valid, event_id
            ORDER BY ingested_at DESC, date_trunc('week', batch_date) DESC, merit
        )
)
WHERE in_baseline OR in_candidate OR NOT valid
GROUP BY event_date
