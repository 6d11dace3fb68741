SELECT dataset, event_id, business_key, order_id, event_time,
    EXISTS (
        FROM all_deliveries AS sent
        WHERE sent.dataset = 'orders' AND NOT sent.valid AND sent.order_id = child.order_id
    ) AS order_in_quarantine
FROM silver_events AS child
WHERE dataset IN ('payments', 'shipments', 'returns')
    AND order_id NOT IN (SELECT order_id FROM silver_orders UNION SELECT order_id FROM stored_orders)
