SELECT record_type, record_id, block_number, timestamp, strftime(timestamp, '%Y%m')::INT AS month, amount
FROM (
    SELECT 'block' AS record_type, block_hash AS record_id, block_number, timestamp, total_difficulty AS amount
    FROM {{normalize_ethereum_blocks}}
    UNION ALL
    SELECT 'transaction', tx_hash, block_number, timestamp, value FROM {{normalize_ethereum_transactions}}
)
