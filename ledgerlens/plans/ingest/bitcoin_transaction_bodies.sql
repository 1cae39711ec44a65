WITH listed AS (
    SELECT * EXCLUDE (txids), unnest(txids) AS key, generate_subscripts(txids, 1) - 1 AS tx_index
    FROM {{accepted_bitcoin_blocks}}
)
SELECT
    block_height,
    tx_index::INT AS tx_index,
    doc ->> '$.txid' AS tx_hash,
    block_hash,
    (doc ->> '$.size')::BIGINT AS size,
    (doc ->> '$.weight')::BIGINT AS weight,
    coalesce((doc ->> '$.fee')::BIGINT, 0) AS fee,
    json_array_length(doc, '$.vin')::BIGINT AS input_count,
    json_array_length(doc, '$.vout')::BIGINT AS output_count,
    timestamp,
    listed.collected_at,
    doc
FROM listed
JOIN {{readable_responses}} USING (cycle_id, key)
WHERE chain = 'bitcoin' AND kind = 'tx' AND error IS NULL AND http_status < 400
    AND 5 = list_count(json_extract_string(doc, ['$.txid', '$.size', '$.weight', '$.vin', '$.vout']))
QUALIFY row_number() OVER (PARTITION BY block_height, key ORDER BY tx_index, response_id) = 1
