WITH stored_blocks AS (
    SELECT chain, position, block_hash, timestamp, transaction_count, collected_at FROM {{all_blocks}}
)
SELECT *, false AS is_new FROM stored_blocks
UNION ALL
SELECT *, true FROM {{landed_blocks}} ANTI JOIN stored_blocks USING (chain, position, block_hash)
