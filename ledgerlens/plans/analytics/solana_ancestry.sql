WITH RECURSIVE
blocks AS (
    SELECT slot, block_hash, if(parent_slot < slot, parent_slot, NULL) AS lower_slot, previous_block_hash
    FROM solana_blocks
    WHERE block_hash != ''
    QUALIFY row_number() OVER (
        PARTITION BY slot, block_hash ORDER BY collected_at, parent_slot, previous_block_hash
    ) = 1
),
traced AS (
    SELECT child.slot, child.block_hash, child.slot AS root_slot, child.block_hash AS root_hash, 0::BIGINT AS depth
    FROM blocks AS child
    ANTI JOIN blocks AS parent ON parent.slot = child.lower_slot AND parent.block_hash = child.previous_block_hash
    UNION ALL
    SELECT child.slot, child.block_hash, root_slot, root_hash, depth + 1
    FROM blocks AS child
    JOIN traced AS parent ON parent.slot = child.lower_slot AND parent.block_hash = child.previous_block_hash
)
SELECT *, slot - root_slot - depth AS skipped_slots FROM traced
