WITH objects AS (
    SELECT DISTINCT record_id, dataset, arrived_at,
        json_keys(CASE WHEN json_valid(payload) THEN payload END) AS names
    FROM stream_records
    WHERE dataset IN (SELECT dataset FROM declared_fields)
        AND json_valid(payload) AND regexp_full_match(payload, '(?s)\s*\{.*')
), sightings AS (
    SELECT DISTINCT record_id, dataset, arrived_at, unnest(names) AS field_name FROM objects
), fields AS (
    SELECT dataset, field_name, count(place) > 0 AS declared, count(record_id) AS records,
        min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
    FROM sightings FULL JOIN declared_fields USING (dataset, field_name)
    GROUP BY ALL
)
SELECT dataset, field_name, declared, records,
    (SELECT count(*) FROM objects WHERE objects.dataset = fields.dataset) - records AS absent_records,
    first_seen, last_seen
FROM fields
