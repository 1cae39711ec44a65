SELECT chain, total_transactions, total_blocks,
    round(100 * total_transactions / total_blocks) / 100 AS avg_tx_per_block,
    round(100 * total_transactions / span) / 100 AS tx_per_second,
    3600 * total_blocks / span AS blocks_per_hour
FROM (
    SELECT if(chain = 'bitcoin', 'Bitcoin', 'Solana') AS chain,
        coalesce(sum(transaction_count), 0)::BIGINT AS total_transactions,
        count(*) AS total_blocks,
        nullif(epoch(max(timestamp)) - epoch(min(timestamp)), 0) AS span
    FROM {{all_blocks}}
    WHERE chain != 'ethereum'
    GROUP BY 1
)
