-- The block that counts for each height, with its cycle and its id list.
SELECT
    header.position AS block_height,
    header.doc ->> '$.id' AS block_hash,
    to_timestamp((header.doc ->> '$.timestamp')::BIGINT) AS timestamp,
    header.doc ->> '$.previousblockhash' AS previous_block_hash,
    header.doc ->> '$.merkle_root' AS merkle_root,
    trunc((header.doc ->> '$.difficulty')::DECIMAL(38, 18))::BIGINT AS difficulty,
    (header.doc ->> '$.nonce')::BIGINT AS nonce,
    (header.doc ->> '$.size')::BIGINT AS size,
    (header.doc ->> '$.weight')::BIGINT AS weight,
    (header.doc ->> '$.tx_count')::BIGINT AS transaction_count,
    header.collected_at,
    header.cycle_id,
    json_extract_string(ids.doc, '$[*]') AS txids
FROM {{complete_bitcoin_headers}} AS header
JOIN {{readable_responses}} AS ids USING (chain, cycle_id, key)
WHERE header.position IS NOT NULL
    AND ids.kind = 'txids' AND ids.error IS NULL AND ids.http_status < 400 AND json_type(ids.doc) = 'ARRAY'
QUALIFY row_number() OVER (PARTITION BY header.position ORDER BY header.response_id, ids.response_id) = 1
