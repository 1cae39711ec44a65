SELECT source,
    round(100 * sum(collection_duration_ms) / count(*)) / 100 AS avg_duration_ms,
    round(100 * sum(records_collected) / count(*)) / 100 AS avg_records,
    round(100000 * sum(records_collected) / nullif(sum(collection_duration_ms), 0)) / 100 AS records_per_second
FROM collection_metrics
WHERE metric_time > {{report_time}} - INTERVAL 10 MINUTE
GROUP BY source
