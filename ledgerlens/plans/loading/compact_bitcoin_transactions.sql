SELECT * EXCLUDE (source), count(*) OVER (PARTITION BY tx_hash, block_height, block_hash) AS copies
FROM bitcoin_transactions
QUALIFY row_number() OVER (
    PARTITION BY tx_hash, block_height, block_hash
    ORDER BY collected_at, fee DESC, size, weight, input_count, output_count, timestamp
) = 1
