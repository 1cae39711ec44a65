SELECT 'Bitcoin' AS chain, 'Satoshi' AS unit,
    round(100 * sum(fee) / count(fee)) / 100 AS avg_fee,
    round(45000 * sum(fee) / (10000 * count(fee))) / 10000 AS approx_usd
FROM bitcoin_transactions
UNION ALL
SELECT 'Solana', 'Lamport',
    round(100 * sum(fee) / count(fee)) / 100,
    round(100 * sum(fee) / (1000 * count(fee))) / 1000000
FROM solana_transactions
