SELECT dataset, batch_date, count(is_listed) AS listed_files,
    coalesce(sum(promised), 0)::BIGINT AS declared_rows,
    coalesce(sum(landed), 0)::BIGINT AS landed_rows,
    count(*) FILTER (landed IS NULL) AS missing_files,
    count(*) FILTER (is_listed IS NULL) AS unlisted_files,
    count(*) FILTER (is_listed AND landed > 0 AND promised IS DISTINCT FROM landed)
        AS miscounted_files,
    missing_files + unlisted_files + miscounted_files = 0 AS matches
FROM (
    SELECT DISTINCT dataset, batch_date, file_id, declared_rows AS promised, true AS is_listed
    FROM manifest_files
)
FULL JOIN (SELECT dataset, batch_date, file_id, count(*) AS landed FROM all_deliveries GROUP BY ALL)
    USING (dataset, batch_date, file_id)
GROUP BY dataset, batch_date
