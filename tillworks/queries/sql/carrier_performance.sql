SELECT tidy_name AS carrier, date_trunc('week', timezone('UTC', started_at))::DATE AS week_start,
    count(*) AS shipments,
    count(*) FILTER (status = 'DELIVERED') AS delivered,
    count(*) FILTER (status = 'LOST') AS lost,
    count(promised_date) FILTER (status = 'DELIVERED' AND delivered_at IS NOT NULL) AS judged,
    count(*) FILTER (status = 'DELIVERED' AND timezone('UTC', delivered_at)::DATE <= promised_date)
        AS on_time,
    on_time / nullif(judged, 0) AS on_time_rate,
    avg((epoch_us(delivered_at) - epoch_us(started_at)) / 3.6e9)
        FILTER (status = 'DELIVERED' AND delivered_at >= started_at) AS mean_delivery_hours
FROM (SELECT * EXCLUDE (carrier), lower(trim(carrier, ' ')) AS tidy_name FROM current_events)
JOIN (SELECT shipment_id, min(event_time) AS started_at FROM silver_shipments GROUP BY ALL)
    USING (shipment_id)
GROUP BY 1, 2
