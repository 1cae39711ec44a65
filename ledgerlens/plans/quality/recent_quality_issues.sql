SELECT detected_at, source, record_type, record_id, issues, warnings
FROM data_quality
WHERE issue_count > 0
ORDER BY detected_at DESC, source, record_type, record_id, issues, warnings
LIMIT 20
