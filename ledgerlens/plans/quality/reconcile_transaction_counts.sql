WITH blocks AS (
    SELECT chain, position, coalesce(block_hash, '') AS block_hash, max(transaction_count) AS declared,
        true AS has_block
    FROM {{all_blocks}}
    GROUP BY 1, 2, 3
),
transactions AS (
    SELECT chain, position, coalesce(block_hash, '') AS block_hash, count(DISTINCT tx_id) AS found
    FROM {{all_transactions}}
    GROUP BY 1, 2, 3
)
SELECT chain, position, block_hash, declared,
    CASE
        WHEN chain = 'bitcoin' AND declared > 25 THEN 25
        WHEN chain = 'solana' AND declared > 50 THEN 50
        ELSE declared
    END AS expected,
    coalesce(found, 0) AS "stored",
    CASE
        WHEN has_block IS NULL THEN 'no_block'
        WHEN expected IS NULL THEN 'unknown'
        WHEN "stored" = expected THEN 'complete'
        WHEN "stored" < expected THEN 'short'
        ELSE 'excess'
    END AS status
FROM blocks
FULL JOIN transactions USING (chain, position, block_hash)
