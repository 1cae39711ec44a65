-- The blocks of all chains that the landed responses give.
SELECT 'bitcoin' AS chain, block_height AS position, block_hash, timestamp, transaction_count, collected_at
FROM {{normalize_bitcoin_blocks}}
UNION ALL
SELECT 'solana', slot, block_hash, timestamp, transaction_count, collected_at FROM {{normalize_solana_blocks}}
UNION ALL
SELECT 'ethereum', block_number, block_hash, timestamp, transaction_count, collected_at
FROM {{normalize_ethereum_blocks}}
