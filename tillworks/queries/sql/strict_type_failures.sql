SELECT dataset, field_name, count(*) AS lost_values, count(*) FILTER (valid) AS in_valid_rows,
    min(arrived_at) AS first_arrived_at
FROM (
    SELECT DISTINCT line, if(is_object, field_name, '(record)') AS field_name
    FROM payload_values
    WHERE NOT is_object OR (sent IS NOT NULL AND is_null)
)
JOIN parsed_records USING (line)
GROUP BY ALL
