SELECT slot, parent_slot, slot - parent_slot - 1 AS skipped_slots, timestamp
FROM solana_blocks
WHERE skipped_slots >= 5
ORDER BY skipped_slots DESC, slot, parent_slot, timestamp
LIMIT 10
