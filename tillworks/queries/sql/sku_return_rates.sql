SELECT sku, count(*) AS return_count, sum(quantity)::BIGINT AS returned_units,
    coalesce(max(sold), 0)::BIGINT AS units_sold,
    if(units_sold > 0, returned_units / units_sold, NULL) AS return_rate,
    first(reason_code ORDER BY alike DESC, reason_code) AS top_reason,
    max(alike) AS top_reason_returns
FROM (
    SELECT *, count(*) OVER (PARTITION BY sku, reason_code) AS alike
    FROM current_events WHERE return_status <> 'REJECTED'
)
LEFT JOIN (
    SELECT sku, -sum(quantity_delta) AS sold FROM silver_movements
    WHERE movement_type = 'SALE' GROUP BY sku
) USING (sku)
GROUP BY sku
