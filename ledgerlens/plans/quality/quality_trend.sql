SELECT date_trunc('minute', detected_at) AS minute, source,
    count(*) AS quality_events,
    sum(issue_count)::BIGINT AS total_issues,
    sum(warning_count)::BIGINT AS total_warnings,
    round(10 * sum(round(quality_score * 100)) / count(*)) / 1000 AS avg_score
FROM data_quality
GROUP BY ALL
ORDER BY minute DESC, source
LIMIT 30
