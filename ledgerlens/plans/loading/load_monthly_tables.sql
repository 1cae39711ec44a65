SELECT
    table_name,
    if(table_name = 'collection_state', NULL, strftime(time, '%Y%m')::INT) AS month,
    count(*) AS row_count,
    min(time) AS first_time,
    max(time) AS last_time
FROM (
    SELECT chain || '_blocks' AS table_name, timestamp AS time FROM {{all_blocks}}
    UNION ALL SELECT chain || '_transactions', timestamp FROM {{all_transactions}}
    UNION ALL SELECT 'collection_metrics', metric_time FROM collection_metrics
    UNION ALL SELECT 'collection_state', updated_at FROM collection_state
    UNION ALL SELECT 'data_quality', detected_at FROM data_quality
)
GROUP BY ALL
