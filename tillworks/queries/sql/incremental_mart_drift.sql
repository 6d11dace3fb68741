SELECT order_date, store_id, currency,
    CASE
        WHEN kept.order_count IS NULL THEN 'MISSING'
        WHEN rebuilt.order_count IS NULL THEN 'STALE'
        ELSE 'DIFFERENT'
    END AS drift,
    kept.order_count AS stored_order_count, rebuilt.order_count AS rebuilt_order_count,
    kept.net_sales AS stored_net_sales, rebuilt.net_sales AS rebuilt_net_sales
FROM refreshed_sales AS kept
FULL JOIN (FROM sales_by_run WHERE run = 'full') AS rebuilt USING (order_date, store_id, currency)
WHERE (kept.order_count, kept.gross_sales, kept.discount_amount)
    IS DISTINCT FROM (rebuilt.order_count, rebuilt.gross_sales, rebuilt.discount_amount)
