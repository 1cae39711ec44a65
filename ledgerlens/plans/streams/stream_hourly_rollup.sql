SELECT chain, date_trunc('hour', timestamp) AS hour, count(*) AS block_count,
    coalesce(sum(transaction_count), 0)::BIGINT AS total_transactions
FROM {{all_blocks}}
WHERE timestamp IS NOT NULL
GROUP BY ALL
