SELECT dataset, currency, count(*) AS source_rows,
    count(*) FILTER (valid AND place = 1) AS published_rows,
    coalesce(sum(money), 0) AS source_amount,
    coalesce(sum(money) FILTER (valid AND place = 1), 0) AS published_amount,
    coalesce(sum(money) FILTER (valid AND place > 1), 0) AS duplicate_amount,
    coalesce(sum(money) FILTER (NOT valid), 0) AS quarantined_amount
FROM (
    SELECT *, coalesce(gross_amount, amount) AS money,
        row_number() OVER (PARTITION BY dataset, valid, event_id ORDER BY merit) AS place
    FROM all_deliveries WHERE dataset IN ('orders', 'payments')
)
GROUP BY ALL
