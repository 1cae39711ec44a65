SELECT chain, time::DATE AS day,
    count(is_block) AS blocks,
    coalesce(sum(transaction_count), 0)::BIGINT AS declared_transactions,
    count(is_late) AS transactions,
    coalesce(sum(fee), 0)::BIGINT AS total_fees,
    count(*) FILTER (is_late) AS late_transactions,
    count(error_count) AS cycles,
    coalesce(sum(error_count), 0)::BIGINT AS collection_errors,
    count(is_finding) AS quality_findings
FROM (
    SELECT chain, timestamp AS time, true AS is_block, transaction_count FROM {{all_blocks}}
    UNION ALL BY NAME
    SELECT chain, timestamp AS time, collected_at > timestamp + INTERVAL 1 HOUR AS is_late, fee
    FROM {{all_transactions}}
    UNION ALL BY NAME
    SELECT source AS chain, metric_time AS time, error_count FROM collection_metrics
    UNION ALL BY NAME
    SELECT source AS chain, detected_at AS time, true AS is_finding FROM data_quality
)
WHERE chain IN ('bitcoin', 'solana') AND time IS NOT NULL
GROUP BY 1, 2
