SELECT dataset, batch_date, count(*) AS file_count,
    count(*) FILTER (size_bytes IS NULL OR size_bytes < 0) AS unknown_size_files,
    coalesce(sum(size_bytes) FILTER (size_bytes >= 0), 0)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes BETWEEN 0 AND 268435455) AS small_files,
    greatest((total_bytes + 536870911) // 536870912, 1) AS target_files,
    small_files > 10 AND target_files < file_count AS needs_compaction
FROM (SELECT DISTINCT * FROM manifest_files)
GROUP BY dataset, batch_date
