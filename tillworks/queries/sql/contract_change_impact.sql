WITH judged AS (
    SELECT errors AS old_errors,
        list_filter(
            errors,
            lambda error: NOT (error = 'order_status:unsupported_value' AND order_status = 'ON_HOLD')
                AND NOT (error = 'currency:unsupported_value' AND currency = 'CAD')
        ) || if(customer_email IS NULL, ['customer_email:required'], []) AS new_errors
    FROM all_deliveries WHERE dataset = 'orders'
)
SELECT dq_error,
    count(*) FILTER (list_contains(old_errors, dq_error)) AS failing_now,
    count(*) FILTER (list_contains(new_errors, dq_error)) AS failing_then,
    count(*) FILTER (len(old_errors) = 0) AS newly_rejected,
    count(*) FILTER (len(new_errors) = 0) AS newly_accepted
FROM (SELECT *, unnest(list_distinct(old_errors || new_errors)) AS dq_error FROM judged)
GROUP BY dq_error
