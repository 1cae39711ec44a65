SELECT signature, slot, issues, warnings, is_valid, quality_level, quality_score, completeness,
    status IS NOT DISTINCT FROM 'failed' AS is_failed
FROM {{graded_records}}
WHERE chain = 'solana' AND record_type = 'transaction'
