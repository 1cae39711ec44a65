WITH solana_blocks AS (SELECT *, collected_at AS graded_at FROM {{normalize_solana_blocks}}),
solana_transactions AS {{normalize_solana_transactions}}
SELECT record_type, record_id, slot, timestamp, strftime(timestamp, '%Y%m')::INT AS month, quality_level, quality_score
FROM (
    WITH checked AS (FROM {{solana_block_findings}} UNION ALL BY NAME FROM {{solana_transaction_findings}})
    FROM {{grades}}
)
