SELECT name AS chain, count(tx_id) AS total_transactions,
    count(tx_id) / nullif(epoch(max(timestamp)) - epoch(min(timestamp)), 0) AS tx_per_second
FROM (VALUES ('Bitcoin'), ('Solana')) AS chains (name)
LEFT JOIN {{all_transactions}} AS transactions ON transactions.chain = lower(name)
GROUP BY name
