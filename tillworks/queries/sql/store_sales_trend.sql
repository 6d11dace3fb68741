SELECT store_id, currency, day AS order_date,
    coalesce(sum(mart.net_sales) FILTER (mart.order_date = day), 0) AS net_sales,
    coalesce(sum(mart.net_sales) FILTER (mart.order_date BETWEEN day - 6 AND day), 0) AS net_sales_7d,
    coalesce(sum(mart.net_sales) FILTER (mart.order_date = day - 7), 0) AS net_sales_week_before
FROM (
    SELECT *, DATE '2025-03-03' + unnest(range(35))::INTEGER AS day
    FROM sales_by_run WHERE run = 'full'
) AS mart
GROUP BY store_id, currency, day
