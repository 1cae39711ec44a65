SELECT
    number AS block_number,
    block ->> '$.hash' AS block_hash,
    timestamp,
    block ->> '$.parentHash' AS parent_hash,
    block ->> '$.miner' AS miner,
    (block ->> '$.difficulty')::BIGINT AS difficulty,
    digits AS total_difficulty,
    (block ->> '$.size')::BIGINT AS size,
    (block ->> '$.gasLimit')::BIGINT AS gas_limit,
    (block ->> '$.gasUsed')::BIGINT AS gas_used,
    len(transactions) AS transaction_count,
    collected_at
FROM {{usable_ethereum_blocks}}
JOIN {{ethereum_amounts}} ON hex = coalesce(block ->> '$.totalDifficulty', '0x0')
QUALIFY row_number() OVER (PARTITION BY number ORDER BY response_id) = 1
