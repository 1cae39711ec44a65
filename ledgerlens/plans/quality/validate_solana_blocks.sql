SELECT slot, block_hash, issues, warnings, is_valid, quality_level, quality_score, completeness, skipped_slots,
    epoch(graded_at) - epoch(timestamp) AS age_seconds
FROM {{graded_records}}
WHERE chain = 'solana' AND record_type = 'block'
