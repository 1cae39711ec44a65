WITH transactions AS (
    SELECT chain, coalesce(slot, block_height) AS position, block_hash, coalesce(signature, tx_hash) AS tx_id,
        timestamp, collected_at, fee, status, NULL::VARCHAR AS value, quality_score
    FROM {{graded_records}}
    WHERE record_type = 'transaction'
    UNION ALL
    SELECT 'ethereum', block_number, block_hash, tx_hash, timestamp, collected_at, NULL, NULL, value, NULL
    FROM ethereum_transactions
),
blocks AS (
    SELECT 'bitcoin' AS chain, block_height AS position, block_hash, max(transaction_count) AS declared, max(size) size
    FROM bitcoin_blocks GROUP BY ALL
    UNION ALL SELECT 'solana', slot, block_hash, max(transaction_count), NULL FROM solana_blocks GROUP BY ALL
    UNION ALL
    SELECT 'ethereum', block_number, block_hash, max(transaction_count), max(size) FROM ethereum_blocks GROUP BY ALL
)
SELECT t.*, b.chain IS NOT NULL AS has_block, declared AS block_transactions, size AS block_size
FROM transactions AS t
LEFT JOIN blocks AS b ON t.chain = b.chain AND t.position = b.position AND t.block_hash IS NOT DISTINCT FROM b.block_hash
WHERE tx_id != ''
QUALIFY 1 = row_number() OVER (
    PARTITION BY t.chain, t.position, t.block_hash, tx_id
    ORDER BY collected_at, timestamp, fee, status, value, quality_score
)
