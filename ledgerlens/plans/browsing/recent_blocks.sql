SELECT chain, position, block_hash, timestamp, transaction_count
FROM {{all_blocks}}
WHERE timestamp > {{report_time}} - INTERVAL 1 HOUR
