WITH blocks (chain, position, block_hash, timestamp, transaction_count, size) AS (
    SELECT 'bitcoin', block_height, block_hash, timestamp, transaction_count, size FROM bitcoin_blocks
    UNION ALL SELECT 'solana', slot, block_hash, timestamp, transaction_count, NULL FROM solana_blocks
    UNION ALL SELECT 'ethereum', block_number, block_hash, timestamp, transaction_count, size FROM ethereum_blocks
),
days AS (
    SELECT chain, timestamp::DATE AS day, count(*) AS blocks,
        coalesce(sum(transaction_count) FILTER (transaction_count > 0), 0) AS transactions,
        coalesce(sum(size) FILTER (size > 0), 0) AS bytes,
        date_diff('minute', date_trunc('minute', min(timestamp)), date_trunc('minute', max(timestamp))) AS minutes_spanned,
        first(block_hash ORDER BY position DESC, block_hash NULLS LAST) AS top_hash
    FROM blocks
    GROUP BY chain, day
),
scaled AS (
    SELECT *,
        len(list_filter([1, 2, 3], lambda step: transactions >= pow(1000, step))) AS count_step,
        len(list_filter([1, 2, 3, 4], lambda step: bytes >= pow(1024, step))) AS size_step,
        nullif(regexp_extract(top_hash, '^(?:0x)?([0-9a-fA-F]{64})$', 1), '') AS digits
    FROM days
)
SELECT chain, day, blocks,
    if(count_step = 0, transactions::VARCHAR, printf(
        '%.2f%s', round(100 * transactions / pow(1000, count_step)) / 100, ['K', 'M', 'B'][count_step]
    )) AS transactions_text,
    if(chain = 'solana', NULL, printf(
        '%.2f %s', round(100 * bytes / pow(1024, size_step)) / 100, ['B', 'KiB', 'MiB', 'GiB', 'TiB'][size_step + 1]
    )) AS size_text,
    minutes_spanned,
    if(length(top_hash) > 20, left(top_hash, 12) || '...' || right(top_hash, 8), coalesce(top_hash, '')) AS top_id,
    -- Integers of any width can only be added here, so the value is built up bit by bit.
    list_reduce(
        string_split(unhex(digits)::BIT::VARCHAR, ''),
        lambda value, next: (value::BIGNUM + value::BIGNUM + next::BIGNUM)::VARCHAR
    ) AS top_hash_value
FROM scaled
