SELECT {{report_time}} AS detected_at, chain AS source, record_type, record_id, quality_level, quality_score,
    len(issues)::INT AS issue_count,
    len(warnings)::INT AS warning_count,
    coalesce(array_to_string(issues, '; '), '') AS issues,
    coalesce(array_to_string(warnings, '; '), '') AS warnings
FROM {{graded_records}}
WHERE quality_level != 'high'
