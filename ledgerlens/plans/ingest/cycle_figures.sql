-- The cycle metrics without their messages, whose wording is free.
WITH bitcoin AS {{accepted_bitcoin_blocks}},
solana AS {{accepted_solana_blocks}},
ethereum AS {{usable_ethereum_blocks}},
records AS (
    SELECT 'bitcoin' AS chain, cycle_id, 1 AS records FROM bitcoin
    UNION ALL SELECT 'bitcoin', cycle_id, 1 FROM bitcoin JOIN {{normalize_bitcoin_transactions}} USING (block_height)
    UNION ALL SELECT 'solana', cycle_id, 1 FROM solana
    UNION ALL SELECT 'solana', cycle_id, 1 FROM solana JOIN {{normalize_solana_transactions}} USING (slot)
    UNION ALL SELECT 'ethereum', arg_min(cycle_id, response_id), 1 FROM ethereum GROUP BY number
    UNION ALL
    SELECT 'ethereum', arg_min(cycle_id, response_id), arg_min(len(transactions), response_id)
    FROM ethereum WHERE sound GROUP BY number
),
flawless AS (
    SELECT chain, response_id, true AS flawless FROM {{complete_bitcoin_headers}}
    UNION ALL SELECT 'ethereum', response_id, true FROM ethereum WHERE sound
)
SELECT
    chain AS source,
    cycle_id,
    min(collected_at) AS metric_time,
    coalesce(any_value(records), 0)::BIGINT AS records_collected,
    sum(duration_ms)::BIGINT AS collection_duration_ms,
    bool_or(outcome = 'error' OR (outcome = 'ok' AND kind = 'block' AND chain != 'solana' AND flawless IS NULL))
        FILTER (kind != 'tx') IS TRUE::BIGINT AS error_count
FROM {{readable_responses}}
JOIN {{response_outcomes}} USING (chain, response_id, kind, cycle_id)
LEFT JOIN flawless USING (chain, response_id)
LEFT JOIN (SELECT chain, cycle_id, sum(records) AS records FROM records GROUP BY ALL) USING (chain, cycle_id)
GROUP BY chain, cycle_id
