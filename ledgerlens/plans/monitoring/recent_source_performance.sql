WITH collection_metrics AS (FROM collection_metrics WHERE metric_time > {{report_time}} - INTERVAL 1 HOUR)
FROM {{source_performance}}
