SELECT timestamp::DATE AS day, avg(size) AS avg_size_bytes, avg(weight) AS avg_weight, max(size) AS max_size_bytes,
    avg(transaction_count) AS avg_tx_count
FROM bitcoin_blocks
WHERE timestamp IS NOT NULL
GROUP BY ALL
