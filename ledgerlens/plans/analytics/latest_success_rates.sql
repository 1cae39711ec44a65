SELECT date_trunc('hour', timestamp) AS hour,
    count(*) FILTER (status = 'success') AS successful,
    count(*) FILTER (status = 'failed') AS failed,
    round(10000 * successful / count(*)) / 100 AS success_rate_percent
FROM solana_transactions
GROUP BY 1
ORDER BY hour DESC
LIMIT 24
