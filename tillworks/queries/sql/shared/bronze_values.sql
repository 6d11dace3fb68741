-- One row per bronze row and column, with the value as text.
SELECT * FROM (
    SELECT 'orders' AS dataset, batch_date, columns(* EXCLUDE batch_date)::TEXT FROM bronze_orders
    UNION ALL BY NAME
    SELECT 'payments' AS dataset, batch_date, columns(* EXCLUDE batch_date)::TEXT
    FROM bronze_payments
    UNION ALL BY NAME
    SELECT 'inventory_movements' AS dataset, batch_date, columns(* EXCLUDE batch_date)::TEXT
    FROM bronze_inventory_movements
    UNION ALL BY NAME
    SELECT 'shipments' AS dataset, batch_date, columns(* EXCLUDE batch_date)::TEXT
    FROM bronze_shipments
    UNION ALL BY NAME
    SELECT 'returns' AS dataset, batch_date, columns(* EXCLUDE batch_date)::TEXT FROM bronze_returns
) UNPIVOT INCLUDE NULLS (sent_value FOR field_name IN (columns(* EXCLUDE (dataset, batch_date))))
