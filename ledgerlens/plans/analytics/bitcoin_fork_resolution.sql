WITH RECURSIVE
blocks AS (
    SELECT block_height, block_hash, min(previous_block_hash) AS parent_hash
    FROM bitcoin_blocks
    WHERE block_hash IS NOT NULL
    GROUP BY ALL
),
trees AS (
    SELECT child.*, child.block_height AS root_height, child.block_hash AS root_hash
    FROM blocks AS child
    ANTI JOIN blocks AS parent ON parent.block_height = child.block_height - 1 AND parent.block_hash = child.parent_hash
    UNION ALL
    SELECT child.*, root_height, root_hash
    FROM blocks AS child
    JOIN trees AS parent ON parent.block_height = child.block_height - 1 AND parent.block_hash = child.parent_hash
),
main_chains AS (
    (
        SELECT block_height, block_hash, parent_hash, true AS on_main_chain
        FROM trees
        QUALIFY row_number() OVER (PARTITION BY root_height, root_hash ORDER BY block_height DESC, block_hash) = 1
    )
    UNION ALL
    SELECT parent.*, true
    FROM main_chains AS child
    JOIN blocks AS parent ON parent.block_height = child.block_height - 1 AND parent.block_hash = child.parent_hash
)
SELECT block_height, block_hash, root_height,
    max(block_height) OVER (PARTITION BY root_height, root_hash) AS tip_height,
    on_main_chain IS NOT NULL AS is_canonical,
    if(on_main_chain, tip_height - block_height + 1, 0) AS confirmations
FROM trees
LEFT JOIN main_chains USING (block_height, block_hash)
