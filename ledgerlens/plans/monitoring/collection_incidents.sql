WITH moments AS (
    SELECT source, metric_time,
        metric_time <= lag(metric_time) OVER (PARTITION BY source ORDER BY metric_time) + INTERVAL 60 SECOND AS goes_on
    FROM collection_metrics
    WHERE error_count > 0
    GROUP BY source, metric_time
),
incidents AS (
    SELECT *, max(if(goes_on, NULL, metric_time)) OVER (PARTITION BY source ORDER BY metric_time) AS started_at
    FROM moments
),
failures AS (
    SELECT *, count(*) OVER (PARTITION BY source, started_at, error_message) AS frequency
    FROM collection_metrics
    JOIN incidents USING (source, metric_time)
    WHERE error_count > 0
)
SELECT source, started_at, max(metric_time) AS ended_at, count(*) AS failed_cycles,
    sum(collection_duration_ms)::BIGINT AS lost_ms,
    first(error_message ORDER BY frequency DESC, error_message) AS top_message
FROM failures
GROUP BY source, started_at
