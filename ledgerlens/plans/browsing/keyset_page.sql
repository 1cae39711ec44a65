SELECT *
FROM bitcoin_blocks
WHERE block_height < 825000
ORDER BY block_height DESC, block_hash, timestamp, previous_block_hash, merkle_root, difficulty, nonce, size, weight,
    transaction_count, collected_at, source
LIMIT 10
