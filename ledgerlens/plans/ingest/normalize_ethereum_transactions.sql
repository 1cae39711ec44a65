WITH amounts AS {{ethereum_amounts}},
accepted AS (
    SELECT * FROM {{usable_ethereum_blocks}}
    WHERE sound
    QUALIFY row_number() OVER (PARTITION BY number ORDER BY response_id) = 1
)
SELECT
    tx ->> '$.hash' AS tx_hash,
    (tx ->> '$.blockNumber')::BIGINT AS block_number,
    tx ->> '$.blockHash' AS block_hash,
    tx ->> '$.from' AS from_address,
    coalesce(tx ->> '$.to', '') AS to_address,
    paid.digits AS value,
    (tx ->> '$.gas')::BIGINT AS gas,
    price.digits AS gas_price,
    (tx ->> '$.nonce')::BIGINT AS nonce,
    (tx ->> '$.transactionIndex')::BIGINT AS transaction_index,
    timestamp,
    collected_at
FROM (SELECT unnest(transactions) AS tx, timestamp, collected_at FROM accepted)
JOIN amounts AS paid ON paid.hex = (tx ->> '$.value')
JOIN amounts AS price ON price.hex = (tx ->> '$.gasPrice')
