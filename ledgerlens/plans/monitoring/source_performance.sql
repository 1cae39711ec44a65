SELECT source,
    min(metric_time) AS first_collection,
    max(metric_time) AS last_collection,
    count(*) AS cycles,
    sum(records_collected)::BIGINT AS total_records,
    round(100 * total_records / cycles) / 100 AS avg_records,
    round(100 * sum(collection_duration_ms) / cycles) / 100 AS avg_duration_ms,
    sum(error_count)::BIGINT AS total_errors,
    round(10000 * total_errors / cycles) / 100 AS error_rate_percent
FROM collection_metrics
GROUP BY source
