SELECT status, count(*) AS transactions,
    100 * count(*) / (SELECT count(*) FROM solana_transactions) AS percentage,
    round(100 * sum(fee) / count(fee)) / 100 AS avg_fee,
    (SELECT avg_fee FROM {{outcome_profile}}) AS overall_avg_fee
FROM solana_transactions
GROUP BY status
