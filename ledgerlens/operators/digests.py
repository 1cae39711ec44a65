"""Reports written in plain Spark SQL, using the same table names and functions available to user queries."""

DAILY_BLOCK_DIGEST = """
WITH blocks AS (
    SELECT 'bitcoin' AS chain, block_height AS position, block_hash, timestamp, transaction_count, size
    FROM bitcoin_blocks
    UNION ALL SELECT 'solana', slot, block_hash, timestamp, transaction_count, NULL FROM solana_blocks
    UNION ALL SELECT 'ethereum', block_number, block_hash, timestamp, transaction_count, size FROM ethereum_blocks
),
days AS (
    SELECT chain, day,
        count(*) AS blocks,
        sum(CAST(greatest(transaction_count, 0) AS DECIMAL(20, 0))) AS transactions,
        sum(CAST(greatest(size, 0) AS DECIMAL(20, 0))) AS bytes,
        min(timestamp) AS first_time,
        max(timestamp) AS last_time,
        min_by(block_hash, struct(~position, block_hash IS NULL, block_hash)) AS top_hash
    FROM (SELECT *, utc_date(timestamp) AS day FROM blocks)
    GROUP BY chain, day
)
SELECT chain, day, blocks,
    readable_count(transactions) AS transactions_text,
    if(chain = 'solana', NULL, readable_size(bytes)) AS size_text,
    boundaries_between('minute', first_time, last_time) AS minutes_spanned,
    short_id(top_hash) AS top_id,
    if(length(hex_digits(top_hash)) = 64, hex_to_decimal(top_hash), NULL) AS top_hash_value
FROM days
"""
