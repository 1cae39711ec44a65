WITH filled AS (
    SELECT block_height, block_hash, min(timestamp)::DATE AS day, least(max(weight) // 400000, 9)::INT AS fullness
    FROM bitcoin_blocks
    WHERE block_hash IS NOT NULL AND timestamp IS NOT NULL AND weight > 0
    GROUP BY ALL
)
SELECT day, fullness,
    count(DISTINCT (block_height, block_hash)) AS blocks,
    count(fee) AS transactions,
    median(fee / size) AS median_fee_per_byte,
    coalesce(sum(fee), 0)::BIGINT AS total_fees
FROM filled
LEFT JOIN (FROM bitcoin_transactions WHERE fee > 0 AND size > 0) USING (block_height, block_hash)
GROUP BY ALL
