SELECT source, time_bucket(INTERVAL 5 MINUTE, detected_at) AS period_start,
    count(*) AS failed_records,
    sum(issue_count)::BIGINT AS total_issues,
    min(quality_score) AS worst_score,
    min(detected_at) AS first_detected_at
FROM data_quality
WHERE issue_count > 0
GROUP BY ALL
HAVING count(*) >= 5
