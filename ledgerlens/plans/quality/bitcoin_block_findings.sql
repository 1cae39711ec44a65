-- The rules that each Bitcoin block breaks. Expects a graded_at column in bitcoin_blocks.
SELECT * EXCLUDE (present), 'bitcoin' AS chain, 'block' AS record_type, block_height::VARCHAR AS record_id,
    present / 10 AS completeness,
    list_filter([
        if(present < 10, 'missing_fields', NULL),
        if(block_height < 0, 'bad_height', NULL),
        if(coalesce(size, 0) <= 0, 'bad_size', NULL),
        if(coalesce(weight, 0) <= 0, 'bad_weight', NULL),
        if(coalesce(difficulty, 0) < 1, 'bad_difficulty', NULL),
        if(timestamp > graded_at + INTERVAL 2 HOUR, 'future_timestamp', NULL),
        if(timestamp IS NULL, 'missing_timestamp', NULL),
        if(regexp_full_match(block_hash, '[0-9a-fA-F]{64}'), NULL, 'bad_block_hash')
    ], lambda code: code IS NOT NULL) AS issues,
    list_filter([
        if(size > 4000000, 'large_size', NULL),
        if(weight > 4000000, 'large_weight', NULL),
        if(coalesce(transaction_count, 0) < 1, 'no_transactions', NULL),
        if(transaction_count > 10000, 'many_transactions', NULL),
        if(timestamp < graded_at - INTERVAL 8760 HOUR, 'old_timestamp', NULL),
        if(regexp_full_match(merkle_root, '[0-9a-fA-F]{64}'), NULL, 'bad_merkle_root')
    ], lambda code: code IS NOT NULL) AS warnings
FROM (
    SELECT *, list_count([block_hash, previous_block_hash, merkle_root, timestamp::VARCHAR])
        + list_count([block_height, difficulty, nonce, size, weight, transaction_count]) AS present
    FROM bitcoin_blocks
)
