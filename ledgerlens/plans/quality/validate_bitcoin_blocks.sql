SELECT block_height, block_hash, issues, warnings, is_valid, quality_level, quality_score, completeness,
    abs(epoch(graded_at) - epoch(timestamp)) / 3600 AS age_hours
FROM {{graded_records}}
WHERE chain = 'bitcoin' AND record_type = 'block'
