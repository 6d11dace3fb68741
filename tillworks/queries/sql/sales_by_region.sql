SELECT ['format', 'region', NULL, 'total'][grouping(region, store_format) + 1] AS level,
    currency, region, store_format, count(DISTINCT store_id) AS store_count,
    count(*) AS order_count, sum(gross_amount::DECIMAL(19, 2) - discount_amount) AS net_sales
FROM (
    SELECT sold.*, coalesce(region, 'UNKNOWN') AS region,
        coalesce(store_format, 'UNKNOWN') AS store_format
    FROM current_events AS sold LEFT JOIN stores USING (store_id)
    WHERE order_status IN ('PAID', 'FULFILLED', 'RETURNED')
)
GROUP BY currency, ROLLUP (region, store_format)
