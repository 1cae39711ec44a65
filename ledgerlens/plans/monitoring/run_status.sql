WITH collectors AS (
    SELECT *, epoch(if(is_running, {{report_time}}, stopped_at)) - epoch(started_at) AS elapsed
    FROM {{latest_state}}
    FULL JOIN (SELECT 1::BIGINT AS id) USING (id)
)
SELECT id,
    coalesce(is_running, false) AS is_running,
    strftime(started_at, '%Y-%m-%dT%H:%M:%SZ') AS started_at,
    strftime(stopped_at, '%Y-%m-%dT%H:%M:%SZ') AS stopped_at,
    coalesce(total_records, 0) AS total_records,
    coalesce(total_size_bytes, 0) AS total_size_bytes,
    if(
        total_records > 0 AND elapsed > 0 AND epoch({{report_time}}) - epoch(started_at) BETWEEN 0 AND 86400,
        round(100 * total_records / elapsed) / 100,
        0
    ) AS records_per_second
FROM collectors
