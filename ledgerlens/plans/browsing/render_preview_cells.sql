WITH records AS (
    SELECT 'bitcoin_blocks' AS table_name, timestamp, block_height AS position, block_hash AS id,
        transaction_count AS a, difficulty AS b, size AS c, NULL AS status
    FROM bitcoin_blocks
    UNION ALL
    SELECT 'bitcoin_transactions', timestamp, block_height, tx_hash, fee, input_count, output_count, NULL
    FROM bitcoin_transactions
    UNION ALL
    SELECT 'solana_blocks', timestamp, slot, block_hash, block_height, parent_slot, transaction_count, NULL
    FROM solana_blocks
    UNION ALL
    SELECT 'solana_transactions', timestamp, slot, signature, fee, NULL, NULL, status FROM solana_transactions
),
newest AS (
    SELECT *,
        row_number() OVER (PARTITION BY table_name ORDER BY timestamp DESC, position, id, a, b, c, status)::INT row_no,
        if(length(id) > 20, left(id, 12) || '...' || right(id, 8), id) AS short_id,
        (abs(c::HUGEINT) * 100 + 512) // 1024 AS hundredths,
        if(c < 0, '-', '') || hundredths // 100 || '.' || lpad((hundredths % 100)::VARCHAR, 2, '0') || ' KB' AS size
    FROM records
    QUALIFY row_no <= 550
)
SELECT table_name, row_no, timestamp,
    list_transform(CASE table_name
        WHEN 'bitcoin_blocks' THEN [position::VARCHAR, short_id, a::VARCHAR, format('{:,}', b), size]
        WHEN 'bitcoin_transactions' THEN [short_id, position::VARCHAR, format('{:,}', a), b::VARCHAR, c::VARCHAR]
        WHEN 'solana_blocks' THEN [position::VARCHAR, a::VARCHAR, short_id, b::VARCHAR, c::VARCHAR]
        ELSE [short_id, position::VARCHAR, format('{:,}', a), status]
    END, lambda cell: coalesce(cell, '')) AS cells
FROM newest
