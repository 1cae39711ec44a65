SELECT chain, position, block_hash, timestamp, count(found) AS stored_transactions
FROM {{landed_blocks}}
LEFT JOIN (
    SELECT 'bitcoin' AS chain, block_height AS position, true AS found FROM {{normalize_bitcoin_transactions}}
    UNION ALL SELECT 'solana', slot, true FROM {{normalize_solana_transactions}}
    UNION ALL SELECT 'ethereum', block_number, true FROM {{normalize_ethereum_transactions}}
) USING (chain, position)
GROUP BY ALL
