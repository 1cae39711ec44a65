-- Every stored Bitcoin and Solana record with its grade at the default report time.
WITH bitcoin_blocks AS (SELECT *, {{report_time}} AS graded_at FROM bitcoin_blocks),
solana_blocks AS (SELECT *, {{report_time}} AS graded_at FROM solana_blocks),
checked AS (
    FROM {{bitcoin_block_findings}}
    UNION ALL BY NAME FROM {{bitcoin_transaction_findings}}
    UNION ALL BY NAME FROM {{solana_block_findings}}
    UNION ALL BY NAME FROM {{solana_transaction_findings}}
)
FROM {{grades}}
