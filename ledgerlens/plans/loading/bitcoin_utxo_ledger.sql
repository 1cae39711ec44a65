WITH transactions AS (
    FROM {{bitcoin_transaction_bodies}}
    QUALIFY row_number() OVER (PARTITION BY tx_hash ORDER BY block_height, tx_index) = 1
),
outputs AS (
    SELECT tx_hash, block_height, unnest(range(output_count))::INT AS output_index,
        unnest(json_extract(doc, '$.vout[*]')) AS output
    FROM transactions
),
inputs AS (
    SELECT (block_height, tx_index) AS place, tx_hash AS spender, block_height AS spender_height,
        unnest(json_extract(doc, '$.vin[*]')) AS input
    FROM transactions
),
spends AS (
    SELECT input ->> '$.txid' AS tx_hash, try_cast(input ->> '$.vout' AS BIGINT) AS output_index, count(*) AS spends,
        arg_min(spender, place) AS spent_by, min(spender_height) AS spent_height
    FROM inputs
    WHERE json_type(input, '$.txid') = 'VARCHAR' AND json_type(input, '$.vout') IN ('BIGINT', 'UBIGINT')
    GROUP BY 1, 2
)
SELECT tx_hash, output_index, block_height,
    if(json_type(output, '$.value') IN ('BIGINT', 'UBIGINT'), try_cast(output ->> '$.value' AS BIGINT), NULL) AS value,
    coalesce(spends, 0) AS spends,
    CASE WHEN spends IS NULL THEN 'unspent' WHEN spends = 1 THEN 'spent' ELSE 'conflict' END AS status,
    spent_by, spent_height
FROM outputs
LEFT JOIN spends USING (tx_hash, output_index)
