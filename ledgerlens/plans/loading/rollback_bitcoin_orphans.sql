WITH placed AS (
    SELECT *, min(if(is_canonical AND tx_hash != '', block_height, NULL)) OVER (PARTITION BY tx_hash) AS confirmed_at
    FROM bitcoin_transactions
    LEFT JOIN {{bitcoin_fork_resolution}} USING (block_height, block_hash)
)
SELECT tx_hash, block_height, block_hash, fee,
    CASE WHEN is_canonical IS NOT FALSE THEN 'kept' WHEN confirmed_at IS NULL THEN 'dropped' ELSE 'reconfirmed' END fate,
    if(NOT is_canonical, confirmed_at, NULL) AS reconfirmed_height
FROM placed
