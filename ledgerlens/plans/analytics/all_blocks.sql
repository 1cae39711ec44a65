-- The stored blocks of all chains in one shape.
SELECT 'bitcoin' AS chain, block_height AS position, block_hash, block_height - 1 AS parent_position,
    previous_block_hash AS parent_hash, timestamp, transaction_count, collected_at
FROM bitcoin_blocks
UNION ALL
SELECT 'solana', slot, block_hash, parent_slot, previous_block_hash, timestamp, transaction_count, collected_at
FROM solana_blocks
UNION ALL
SELECT 'ethereum', block_number, block_hash, block_number - 1, parent_hash, timestamp, transaction_count, collected_at
FROM ethereum_blocks
