-- The stored transactions of all chains in one shape.
SELECT 'bitcoin' AS chain, block_height AS position, block_hash, tx_hash AS tx_id, fee, timestamp, collected_at
FROM bitcoin_transactions
UNION ALL SELECT 'solana', slot, block_hash, signature, fee, timestamp, collected_at FROM solana_transactions
UNION ALL SELECT 'ethereum', block_number, block_hash, tx_hash, NULL, timestamp, collected_at FROM ethereum_transactions
