-- Silver as each run sees it. A delivery's `turn` says which of the run's merges brought it, and is
-- null if none did: on equal sequences the later merge wins.
SELECT * EXCLUDE (turn) FROM (
    SELECT run, all_deliveries.*,
        CASE
            WHEN run = 'full' OR batch_date NOT BETWEEN first_day AND last_day THEN 0
            WHEN run = 'caught_up' THEN 1
            WHEN batch_date <= loaded_through AND ready_at IS NOT NULL THEN batch_date - first_day + 1
        END AS turn
    FROM all_deliveries
    LEFT JOIN ready_markers USING (batch_date), (
        VALUES
            ('full', NULL::DATE, NULL::DATE, NULL::DATE),
            ('earlier', '2025-04-05', 'infinity', NULL),
            ('caught_up', '2025-04-05', 'infinity', NULL),
            ('one_day_on', '2025-04-05', 'infinity', '2025-04-05'),
            ('two_days_on', '2025-04-05', 'infinity', '2025-04-06'),
            ('before_day', '2025-04-06', 'infinity', NULL),
            ('after_day', '2025-04-06', 'infinity', '2025-04-06'),
            ('before_backfill', '2025-03-10', '2025-03-16', NULL),
            ('after_backfill', '2025-03-10', '2025-03-16', '2025-03-16')
    ) AS runs (run, first_day, last_day, loaded_through)
    WHERE valid AND turn IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY run, dataset, event_id ORDER BY ingested_at DESC, turn DESC, merit, batch_date DESC
) = 1
