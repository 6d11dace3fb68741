SELECT dataset, field_name, sent_value, count(*) AS row_count,
    min(batch_date) AS first_batch, max(batch_date) AS last_batch,
    max(allowed[list_position(allowed, upper(trim(sent_value, ' ')))]) AS near_match
FROM bronze_values JOIN declared_fields USING (dataset, field_name)
WHERE NOT list_contains(allowed, sent_value)
GROUP BY ALL
