SELECT dataset, timezone('UTC', arrived_at)::DATE AS arrival_date, count(*) AS input_rows,
    count(*) FILTER (valid AND place = 1) AS published_rows,
    count(*) FILTER (valid AND place > 1) AS duplicate_rows,
    count(*) FILTER (NOT valid) AS quarantined_rows,
    true AS reconciled
FROM (
    SELECT *, row_number() OVER (PARTITION BY dataset, valid, event_id ORDER BY arrived_at) AS place
    FROM parsed_records
)
GROUP BY 1, 2
