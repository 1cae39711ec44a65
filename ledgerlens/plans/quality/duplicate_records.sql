WITH records (table_name, record_id, content, collected_at) AS (
    SELECT 'bitcoin_blocks', block_height::VARCHAR, json_array(*COLUMNS(* EXCLUDE (collected_at, source))), collected_at
    FROM bitcoin_blocks
    UNION ALL
    SELECT 'solana_blocks', slot::VARCHAR, json_array(*COLUMNS(* EXCLUDE (collected_at, source))), collected_at
    FROM solana_blocks
    UNION ALL
    SELECT 'ethereum_blocks', block_number::VARCHAR, json_array(*COLUMNS(* EXCLUDE (collected_at, source))),
        collected_at
    FROM ethereum_blocks
    UNION ALL
    SELECT 'bitcoin_transactions', tx_hash, json_array(*COLUMNS(* EXCLUDE (collected_at, source))), collected_at
    FROM bitcoin_transactions
    UNION ALL
    SELECT 'solana_transactions', signature, json_array(*COLUMNS(* EXCLUDE (collected_at, source))), collected_at
    FROM solana_transactions
    UNION ALL
    SELECT 'ethereum_transactions', tx_hash, json_array(*COLUMNS(* EXCLUDE (collected_at, source))), collected_at
    FROM ethereum_transactions
)
SELECT table_name, record_id, count(*) AS copies, count(DISTINCT content) AS versions,
    min(collected_at) AS first_collected_at, max(collected_at) AS last_collected_at
FROM records
GROUP BY ALL
HAVING count(*) > 1
