WITH bitcoin_blocks AS (SELECT *, collected_at AS graded_at FROM {{normalize_bitcoin_blocks}}),
bitcoin_transactions AS {{normalize_bitcoin_transactions}}
SELECT record_type, record_id, block_height, timestamp, strftime(timestamp, '%Y%m')::INT AS month, quality_level,
    quality_score
FROM (
    WITH checked AS (FROM {{bitcoin_block_findings}} UNION ALL BY NAME FROM {{bitcoin_transaction_findings}})
    FROM {{grades}}
)
