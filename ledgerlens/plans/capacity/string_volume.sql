WITH volumes (table_name, row_count, bytes) AS (
    SELECT 'bitcoin_blocks', count(*), sum(strlen(concat(block_hash, merkle_root, previous_block_hash)))
    FROM bitcoin_blocks
    UNION ALL SELECT 'solana_blocks', count(*), sum(strlen(concat(block_hash, previous_block_hash)))
    FROM solana_blocks
    UNION ALL SELECT 'bitcoin_transactions', count(*), sum(strlen(concat(tx_hash, block_hash)))
    FROM bitcoin_transactions
    UNION ALL SELECT 'solana_transactions', count(*), sum(strlen(concat(signature, block_hash)))
    FROM solana_transactions
)
SELECT table_name, row_count, string_bytes,
    printf(
        '%.2f %s', round(100 * string_bytes / pow(1024, step)) / 100, ['B', 'KiB', 'MiB', 'GiB', 'TiB'][step + 1]
    ) AS readable_size
FROM (
    SELECT *, coalesce(bytes, 0)::BIGINT AS string_bytes,
        len(list_filter([1, 2, 3, 4], lambda power: bytes >= pow(1024, power))) AS step
    FROM volumes
)
