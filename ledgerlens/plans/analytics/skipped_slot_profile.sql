SELECT avg(slot - parent_slot - 1) AS avg_skipped_slots, max(slot - block_height) AS total_skipped_slots,
    count(*) AS total_blocks
FROM solana_blocks
