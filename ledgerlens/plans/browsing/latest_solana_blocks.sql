SELECT *,
    date_diff('minute', timestamp, {{report_time}}) AS minutes_ago,
    CASE
        WHEN timestamp > {{report_time}} THEN 'FUTURE - INVALID'
        WHEN date_diff('hour', timestamp, {{report_time}}) > 24 THEN 'VERY OLD'
        ELSE 'OK'
    END AS timestamp_status
FROM solana_blocks
ORDER BY slot DESC, block_height, block_hash, timestamp, parent_slot, previous_block_hash, transaction_count,
    collected_at, source
LIMIT 10
