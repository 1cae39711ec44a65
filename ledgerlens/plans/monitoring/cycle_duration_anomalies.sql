SELECT metric_time, source, collection_duration_ms, records_collected, median_ms,
    median(abs(collection_duration_ms - median_ms))
        OVER (PARTITION BY source, metric_time::DATE, records_collected > 0) AS deviation_ms
FROM (
    SELECT *,
        median(collection_duration_ms) OVER (PARTITION BY source, metric_time::DATE, records_collected > 0) AS median_ms
    FROM collection_metrics
)
QUALIFY deviation_ms > 0 AND collection_duration_ms > median_ms + 5 * deviation_ms
