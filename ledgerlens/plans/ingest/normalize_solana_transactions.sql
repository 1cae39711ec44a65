SELECT
    slot,
    tx_index::INT AS tx_index,
    coalesce(tx ->> '$.transaction.signatures[0]', '') AS signature,
    block_hash,
    coalesce((tx ->> '$.meta.fee')::BIGINT, 0) AS fee,
    if((tx ->> '$.meta.err') IS NULL, 'success', 'failed') AS status,
    timestamp,
    collected_at
FROM (
    SELECT * EXCLUDE (transactions), unnest(transactions) AS tx, generate_subscripts(transactions, 1) - 1 AS tx_index
    FROM {{accepted_solana_blocks}}
)
WHERE (tx ->> '$.meta') IS NOT NULL
