SELECT if(dataset IN (SELECT dataset FROM declared_fields), dataset, 'unrouted') AS dataset,
    timezone('UTC', arrived_at)::DATE AS event_date,
    hour(timezone('UTC', arrived_at))::INTEGER AS hour,
    count(*) AS records, count(DISTINCT record_id) AS distinct_records,
    sum(strlen(payload))::BIGINT AS payload_bytes
FROM stream_records
GROUP BY 1, 2, 3
