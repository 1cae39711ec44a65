SELECT count(*) FILTER (status = 'success') AS successful, count(*) FILTER (status = 'failed') AS failed,
    round(100 * sum(fee) / count(fee)) / 100 AS avg_fee
FROM solana_transactions
