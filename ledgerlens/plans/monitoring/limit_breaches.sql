SELECT id, is_running, reason = '' AS within_limits, reason
FROM (
    SELECT *, CASE
        WHEN started_at < {{report_time}} - INTERVAL 10 MINUTE THEN 'time'
        WHEN total_size_bytes >= 5 * pow(1024, 3) THEN 'size'
        ELSE ''
    END AS reason
    FROM {{latest_state}}
)
