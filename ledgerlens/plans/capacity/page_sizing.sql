WITH widths (table_name, total_rows, avg_row_bytes) AS (
    SELECT 'bitcoin_blocks', count(*), avg(strlen(block_hash) + 19 + 28) FROM bitcoin_blocks
    UNION ALL SELECT 'bitcoin_transactions', count(*), avg(strlen(tx_hash) + 19 + 20) FROM bitcoin_transactions
    UNION ALL SELECT 'solana_transactions', count(*), avg(strlen(signature) + 19 + 12) FROM solana_transactions
)
SELECT table_name, total_rows,
    ceil(total_rows / 10)::BIGINT AS pages_of_10,
    ceil(total_rows / 25)::BIGINT AS pages_of_25,
    ceil(total_rows / 50)::BIGINT AS pages_of_50,
    avg_row_bytes,
    ceil(4096 / avg_row_bytes)::BIGINT AS optimal_page_size
FROM widths
