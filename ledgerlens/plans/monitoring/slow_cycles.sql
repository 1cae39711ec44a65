SELECT metric_time, source, collection_duration_ms, records_collected
FROM collection_metrics
WHERE collection_duration_ms > 1000
ORDER BY collection_duration_ms DESC, metric_time, source, records_collected
LIMIT 10
