SELECT *, ts::DATE AS event_date, 'web-tracker' AS source_system, 1 AS contract_version
FROM (
    SELECT event_id, ts, sha256(user_id::TEXT) AS user_id, event_type, value
    FROM events
    WHERE event_id IS NOT NULL AND ts IS NOT NULL AND user_id IS NOT NULL
        AND event_type IN ('view', 'click', 'purchase', 'signup')
        AND (value < 1) IS NOT TRUE
)
QUALIFY row_number() OVER (
    PARTITION BY event_id ORDER BY ts DESC, user_id DESC, event_type DESC, value DESC NULLS LAST
) = 1
