SELECT location_id, week_start,
    (row_number() OVER (chart ORDER BY units_sold DESC, sku))::INTEGER AS sales_rank,
    sku, units_sold, units_sold / sum(units_sold) OVER chart AS unit_share
FROM (
    SELECT location_id, date_trunc('week', event_date)::DATE AS week_start, sku,
        -sum(quantity_delta)::BIGINT AS units_sold
    FROM silver_movements WHERE movement_type = 'SALE' GROUP BY ALL
)
WHERE units_sold > 0
WINDOW chart AS (PARTITION BY location_id, week_start)
QUALIFY sales_rank <= 10
