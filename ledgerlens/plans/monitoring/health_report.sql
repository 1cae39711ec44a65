WITH sources AS (
    SELECT source,
        max(metric_time) AS last_collect,
        round(epoch({{report_time}}) - epoch(max(metric_time)), 1) AS seconds_since_collect,
        coalesce(sum(records_collected), 0)::BIGINT AS records_5min,
        coalesce(sum(error_count), 0)::BIGINT AS errors_5min,
        round(100 * sum(collection_duration_ms) / count(collection_duration_ms)) / 100 AS avg_duration_ms
    FROM (FROM collection_metrics WHERE metric_time > {{report_time}} - INTERVAL 5 MINUTE)
    FULL JOIN (VALUES ('bitcoin'), ('solana')) AS enabled (source) USING (source)
    GROUP BY source
),
judged AS (SELECT *, coalesce(seconds_since_collect < 60 AND errors_5min = 0, false) AS healthy FROM sources)
SELECT source, healthy, last_collect, seconds_since_collect, records_5min, errors_5min, avg_duration_ms,
    if(
        EXISTS (FROM {{latest_state}} WHERE id = 1 AND is_running)
            AND EXISTS (FROM judged WHERE source IN ('bitcoin', 'solana') AND NOT healthy),
        'degraded',
        'healthy'
    ) AS overall_status
FROM judged
