SELECT signature, slot, fee, status,
    median(fee) OVER (PARTITION BY slot) AS slot_median,
    rank() OVER (PARTITION BY slot ORDER BY fee DESC) AS fee_rank
FROM solana_transactions
WHERE fee > 0
QUALIFY fee > 10 * slot_median
