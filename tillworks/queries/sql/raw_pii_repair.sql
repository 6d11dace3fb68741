SELECT * REPLACE (
    CASE action
        WHEN 'KEPT' THEN customer_email
        WHEN 'LOWERED' THEN lower(customer_email)
        WHEN 'HASHED' THEN sha256(lower(trim(customer_email, ' ')))
    END AS customer_email
)
FROM (
    SELECT *,
        CASE
            WHEN coalesce(regexp_full_match(customer_email, '[0-9a-f]{64}'), true) THEN 'KEPT'
            WHEN regexp_full_match(customer_email, '[0-9a-fA-F]{64}') THEN 'LOWERED'
            WHEN regexp_full_match(customer_email, '[0-9a-fA-F]+') THEN 'CLEARED'
            ELSE 'HASHED'
        END AS action
    FROM stored_orders
)
