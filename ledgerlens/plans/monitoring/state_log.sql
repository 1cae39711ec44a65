WITH cycles AS (
    SELECT metric_time,
        sum(sum(records_collected)) OVER (ORDER BY metric_time)::BIGINT AS total_records,
        coalesce(metric_time > lag(metric_time) OVER (ORDER BY metric_time) + INTERVAL 60 SECOND, true) AS begins_run,
        coalesce(metric_time < lead(metric_time) OVER (ORDER BY metric_time) - INTERVAL 60 SECOND, true) AS ends_run
    FROM collection_metrics
    GROUP BY metric_time
),
runs AS (SELECT *, max(if(begins_run, metric_time, NULL)) OVER (ORDER BY metric_time) AS started_at FROM cycles)
SELECT 'stop' AS event, metric_time AS updated_at, false AS is_running, started_at, metric_time AS stopped_at,
    total_records
FROM runs WHERE ends_run
UNION ALL SELECT 'progress', metric_time, true, started_at, NULL, total_records FROM runs
UNION ALL SELECT 'start', metric_time, true, started_at, NULL, 0 FROM runs WHERE begins_run
UNION ALL SELECT 'initial', min(metric_time), false, NULL, NULL, 0 FROM runs HAVING count(*) > 0
