SELECT timestamp::DATE AS day, count(*) AS transaction_count, coalesce(sum(fee), 0)::BIGINT AS total_fees,
    avg(fee) AS avg_fee
FROM bitcoin_transactions
WHERE timestamp IS NOT NULL
GROUP BY ALL
