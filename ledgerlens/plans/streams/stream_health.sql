SELECT source, period_end,
    max(metric_time) AS last_collect,
    sum(records_collected)::BIGINT AS records,
    sum(error_count)::BIGINT AS errors,
    round(100 * sum(collection_duration_ms) / count(*)) / 100 AS avg_duration_ms,
    errors = 0 AND last_collect > period_end - INTERVAL 60 SECOND AS healthy
FROM (
    SELECT *, date_trunc('minute', metric_time) + to_minutes(unnest([1, 2, 3, 4, 5])) AS period_end
    FROM collection_metrics
)
GROUP BY source, period_end
