SELECT slot,
    block_rows IS NOT NULL AS has_block,
    if(declared > 50, 50, declared) AS expected,
    coalesce(signatures, 0) AS seen,
    coalesce(seen >= expected, false) AS complete
FROM (SELECT slot, count(*) AS block_rows, max(transaction_count) AS declared FROM solana_blocks GROUP BY slot)
FULL JOIN (SELECT slot, count(DISTINCT signature) AS signatures FROM solana_transactions GROUP BY slot) USING (slot)
