SELECT 'bitcoin' AS chain, block_height AS position, tx_index, tx_hash AS tx_id, fee
FROM {{normalize_bitcoin_transactions}}
WHERE tx_index < 25
UNION ALL
SELECT 'solana', slot, tx_index, signature, fee
FROM {{normalize_solana_transactions}}
WHERE tx_index < 50
