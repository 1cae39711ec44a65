SELECT coalesce(sum(records_collected), 0)::BIGINT AS total_records,
    (epoch(max(metric_time)) - epoch(min(metric_time)))::BIGINT AS duration_seconds,
    round(100 * total_records / nullif(duration_seconds, 0)) / 100 AS events_per_second
FROM collection_metrics
