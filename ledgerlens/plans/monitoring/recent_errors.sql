SELECT metric_time, source, error_message
FROM collection_metrics
WHERE error_count > 0
ORDER BY metric_time DESC, source, error_message
LIMIT 10
