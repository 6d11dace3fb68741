SELECT dataset, event_id, event_time, ingested_at, business_key, customer_email, event_date,
    source_system, contract_version, errors AS dq_errors, 'QUARANTINED' AS dq_status
FROM all_deliveries WHERE NOT valid
