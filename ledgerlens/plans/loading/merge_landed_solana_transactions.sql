WITH landed AS (
    SELECT * EXCLUDE (tx_index) FROM {{normalize_solana_transactions}}
    WHERE signature != ''
    QUALIFY row_number() OVER (PARTITION BY slot, signature ORDER BY tx_index) = 1
),
known AS (
    SELECT slot, signature, block_hash, fee, status, timestamp, collected_at FROM solana_transactions
    WHERE signature != ''
    QUALIFY row_number() OVER (
        PARTITION BY slot, signature ORDER BY collected_at DESC, block_hash, fee, status, timestamp
    ) = 1
)
SELECT *, 'inserted' AS action FROM landed ANTI JOIN known USING (slot, signature)
UNION ALL SELECT *, 'updated' FROM landed SEMI JOIN known USING (slot, signature)
UNION ALL SELECT *, 'kept' FROM known ANTI JOIN landed USING (slot, signature)
