-- The stored tables are defined here as collection leaves them, so the statements of the views read those.
WITH bitcoin_blocks AS {{normalize_bitcoin_blocks}},
solana_blocks AS {{normalize_solana_blocks}},
ethereum_blocks AS {{normalize_ethereum_blocks}},
collection_metrics AS {{cycle_figures}},
totals (chain, blocks, transactions) AS (
    SELECT 'bitcoin', (SELECT count(*) FROM bitcoin_blocks), count(*) FROM {{normalize_bitcoin_transactions}}
    UNION ALL SELECT 'solana', (SELECT count(*) FROM solana_blocks), count(*) FROM {{normalize_solana_transactions}}
    UNION ALL SELECT 'ethereum', (SELECT count(*) FROM ethereum_blocks), count(*) FROM {{normalize_ethereum_transactions}}
),
views AS (
    SELECT 'totals' AS view_name, *, blocks + transactions AS records FROM totals
    UNION ALL BY NAME
    SELECT 'hourly' AS view_name, chain, hour AS period, block_count AS blocks, total_transactions AS transactions
    FROM {{stream_hourly_rollup}}
    UNION ALL BY NAME
    SELECT 'health' AS view_name, source AS chain, period_end AS period, records, errors, avg_duration_ms, healthy
    FROM {{stream_health}}
)
SELECT stage, view_name, chain, period, blocks * collected AS blocks, transactions * collected AS transactions,
    records * collected AS records, errors, avg_duration_ms, healthy
FROM (SELECT *, (stage = 2 OR chain = 'bitcoin')::INT AS collected FROM (SELECT *, unnest([1, 2]) AS stage FROM views))
WHERE collected = 1 OR view_name = 'totals'
