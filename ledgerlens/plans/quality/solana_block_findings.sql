-- The rules that each Solana block breaks. Expects a graded_at column in solana_blocks.
SELECT * EXCLUDE (present), 'solana' AS chain, 'block' AS record_type, slot::VARCHAR AS record_id,
    present / 6 AS completeness,
    list_filter([
        if(present < 6, 'missing_fields', NULL),
        if(coalesce(block_height, 0) > slot, 'height_above_slot', NULL),
        if(skipped_slots < 0, 'bad_parent_slot', NULL),
        if(timestamp > graded_at + INTERVAL 60 SECOND, 'future_timestamp', NULL),
        if(transaction_count < 0, 'negative_tx_count', NULL)
    ], lambda code: code IS NOT NULL) AS issues,
    list_filter([
        if(skipped_slots > 10, 'many_skipped_slots', NULL),
        if(transaction_count > 50000, 'many_transactions', NULL)
    ], lambda code: code IS NOT NULL) AS warnings
FROM (
    SELECT *, slot - coalesce(parent_slot, 0) - 1 AS skipped_slots,
        2 + list_count([block_height, length(block_hash), parent_slot, transaction_count]) AS present
    FROM solana_blocks
)
