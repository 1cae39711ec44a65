SELECT tx_hash, block_height, issues, warnings, is_valid, quality_level, quality_score, completeness
FROM {{graded_records}}
WHERE chain = 'bitcoin' AND record_type = 'transaction'
