SELECT block_height, block_hash, timestamp, transaction_count, size, weight,
    date_diff('minute', timestamp, {{report_time}}) AS minutes_ago,
    CASE
        WHEN timestamp IS NULL THEN NULL
        WHEN timestamp > {{report_time}} THEN 'FUTURE - INVALID'
        WHEN date_diff('hour', timestamp, {{report_time}}) > 24 THEN 'VERY OLD'
        ELSE 'OK'
    END AS timestamp_status
FROM bitcoin_blocks
ORDER BY block_height DESC, block_hash, timestamp, transaction_count, size, weight
LIMIT 10
