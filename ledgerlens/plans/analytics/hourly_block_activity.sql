SELECT date_trunc('hour', timestamp) AS hour, count(*) AS blocks,
    coalesce(sum(transaction_count), 0)::BIGINT AS transactions
FROM bitcoin_blocks
WHERE timestamp IS NOT NULL
GROUP BY ALL
ORDER BY hour DESC
LIMIT 24
