SELECT date_trunc('hour', timestamp) AS hour,
    count(*) FILTER (status = 'success') AS successful,
    count(*) FILTER (status = 'failed') AS failed,
    100 * successful / count(*) AS success_rate_percent
FROM solana_transactions
GROUP BY 1
