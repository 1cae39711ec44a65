SELECT *, (epoch(end_time) - epoch(started_at))::BIGINT AS elapsed_seconds,
    round(100 * total_records / nullif(elapsed_seconds, 0)) / 100 + 0.0 AS records_per_second
FROM (
    SELECT id, seq, total_records, started_at, if(is_running, {{report_time}}, stopped_at) AS end_time
    FROM collection_state
)
