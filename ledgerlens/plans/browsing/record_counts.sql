WITH chains (chain, blocks, transactions) AS (
    SELECT 'Bitcoin', (SELECT count(*) FROM bitcoin_blocks), (SELECT count(*) FROM bitcoin_transactions)
    UNION ALL
    SELECT 'Solana', (SELECT count(*) FROM solana_blocks), (SELECT count(*) FROM solana_transactions)
)
SELECT *, blocks + transactions AS records
FROM (FROM chains UNION ALL SELECT 'Total', sum(blocks)::BIGINT, sum(transactions)::BIGINT FROM chains)
