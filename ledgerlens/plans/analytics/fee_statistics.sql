SELECT min(fee) AS min_fee, max(fee) AS max_fee, avg(fee) AS avg_fee, median(fee) AS median_fee,
    coalesce(sum(fee), 0)::BIGINT AS total_fees
FROM bitcoin_transactions
