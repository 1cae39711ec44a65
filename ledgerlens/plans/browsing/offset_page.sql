SELECT ((row_no + 9) // 10)::INT AS page, *
FROM (
    SELECT row_number() OVER (ORDER BY timestamp DESC, block_height, block_hash, transaction_count) AS row_no,
        block_height, block_hash, timestamp, transaction_count
    FROM bitcoin_blocks
)
WHERE page IN (1, 2, 3, 1001)
