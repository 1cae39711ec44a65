-- The block that counts for each slot, with its cycle and its transactions as JSON.
SELECT
    position AS slot,
    coalesce((doc ->> '$.result.blockHeight')::BIGINT, 0) AS block_height,
    coalesce(doc ->> '$.result.blockhash', '') AS block_hash,
    coalesce(to_timestamp(nullif((doc ->> '$.result.blockTime')::BIGINT, 0)), collected_at) AS timestamp,
    coalesce((doc ->> '$.result.parentSlot')::BIGINT, 0) AS parent_slot,
    coalesce(doc ->> '$.result.previousBlockhash', '') AS previous_block_hash,
    coalesce(json_array_length(doc, '$.result.transactions'), 0)::BIGINT AS transaction_count,
    collected_at,
    cycle_id,
    json_extract(doc, '$.result.transactions[*]') AS transactions
FROM {{readable_responses}}
WHERE chain = 'solana' AND kind = 'block' AND position IS NOT NULL AND error IS NULL
    AND len(json_keys(doc, '$.result')) > 0
QUALIFY row_number() OVER (PARTITION BY position ORDER BY response_id) = 1
