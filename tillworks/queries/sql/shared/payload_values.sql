-- One row per routed record (`line` tells copies apart) and declared field, typed by its kind.
SELECT *,
    coalesce(as_text, as_time::TEXT, as_date::TEXT, as_number::TEXT) IS NULL AS is_null,
    coalesce(
        (is_required AND is_null) OR NOT list_contains(allowed, as_text) OR as_number < minimum,
        false
    ) AS breaks_rule
FROM (
    SELECT *,
        if(kind = 'text', sent, NULL) AS as_text,
        if(kind = 'timestamp' AND regexp_full_match(sent, '\d{4}-.*'), try_cast(sent AS TIMESTAMPTZ), NULL) AS as_time,
        if(kind = 'date' AND regexp_full_match(sent, '\d{4}-.*'), try_cast(sent AS DATE), NULL) AS as_date,
        CASE
            WHEN kind = 'money' THEN try_cast(sent AS DECIMAL(18, 2))
            WHEN kind = 'int' AND regexp_full_match(sent, '-?\d+') THEN try_cast(sent AS INTEGER)
        END AS as_number
    FROM (
        SELECT * EXCLUDE (document, payload),
            document IS NOT NULL AS is_object,
            -- A long fraction is cut out of the text, as DuckDB would read it as a double.
            if(
                json_type(document, field_name) = 'DOUBLE' AND length(document ->> field_name) > 15,
                regexp_extract(payload, '"' || field_name || '"\s*:\s*([-+.\deE]+)', 1),
                document ->> field_name
            ) AS sent
        FROM (
            SELECT row_number() OVER (ORDER BY record_id) AS line, record_id, dataset, arrived_at,
                payload,
                CASE WHEN json_valid(payload) AND regexp_full_match(payload, '(?s)\s*\{.*') THEN payload END AS document
            FROM stream_records
        )
        JOIN declared_fields USING (dataset)
    )
)
