SELECT event_date, count(*) AS row_count,
    count(*) FILTER (customer_email IS NULL) AS null_values,
    count(*) FILTER (is_hash) AS hashed_values,
    count(*) FILTER (NOT is_hash) AS unhashed_values,
    min(event_id) FILTER (NOT is_hash) AS first_bad_event_id,
    unhashed_values = 0 AS passed
FROM (
    SELECT *, length(customer_email) = 64 AND trim(customer_email, '0123456789abcdef') = '' AS is_hash
    FROM stored_orders
)
GROUP BY event_date
