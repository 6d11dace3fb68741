SELECT dataset, field_name, is_required,
    count(batch_date) AS row_count,
    count(batch_date) - count(sent_value) AS null_rows,
    count(*) FILTER (trim(sent_value, ' ') = '') AS blank_rows,
    count(DISTINCT sent_value) AS distinct_values
FROM declared_fields LEFT JOIN bronze_values USING (dataset, field_name)
GROUP BY ALL
