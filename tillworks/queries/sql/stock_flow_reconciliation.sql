SELECT sku, coalesce(sum(quantity), 0)::BIGINT AS returned_units,
    coalesce(sum(quantity_delta) FILTER (status = 'RETURN'), 0)::BIGINT AS restocked_units,
    coalesce(sum(quantity_delta) FILTER (status = 'TRANSFER_OUT'), 0)::BIGINT AS transfer_out_units,
    coalesce(sum(quantity_delta) FILTER (status = 'TRANSFER_IN'), 0)::BIGINT AS transfer_in_units,
    returned_units - restocked_units AS restock_gap,
    transfer_out_units + transfer_in_units AS transfer_gap,
    restock_gap = 0 AND transfer_gap = 0 AS balanced
FROM (
    FROM current_events WHERE return_status IN ('RECEIVED', 'REFUNDED')
    UNION ALL
    FROM silver_movements WHERE movement_type IN ('RETURN', 'TRANSFER_OUT', 'TRANSFER_IN')
)
GROUP BY sku
