SELECT *, breached AND lag(breached, 1, false) OVER (PARTITION BY dataset ORDER BY batch_date) AS alert
FROM (
    SELECT dataset, batch_date, count(*) AS input_rows,
        count(*) FILTER (NOT valid) AS quarantined_rows,
        quarantined_rows / input_rows AS quarantine_rate,
        quarantined_rows * 200 > input_rows AS breached
    FROM all_deliveries
    GROUP BY dataset, batch_date
)
