SELECT name AS chain, avg(transaction_count) AS avg_tx_per_block
FROM (VALUES ('Bitcoin'), ('Solana'), ('Ethereum')) AS chains (name)
LEFT JOIN {{all_blocks}} AS blocks ON blocks.chain = lower(name)
GROUP BY name
