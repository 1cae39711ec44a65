WITH responses AS (
    SELECT *, if(chain = 'bitcoin', doc::JSON, doc -> '$.result') AS payload
    FROM {{readable_responses}}
    JOIN {{response_outcomes}} USING (chain, response_id, kind, cycle_id)
    LEFT JOIN (SELECT 'ethereum' AS chain, response_id, sound FROM {{usable_ethereum_blocks}}) USING (chain, response_id)
    LEFT JOIN (SELECT chain, response_id, true AS complete FROM {{complete_bitcoin_headers}}) USING (chain, response_id)
)
SELECT chain, response_id, kind, cycle_id, position,
    CASE
        WHEN outcome = 'error' THEN CASE
            WHEN error IS NOT NULL THEN 'transport'
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_status'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'invalid_json'
            ELSE 'rpc_error' END
        WHEN outcome = 'absent' THEN NULL
        WHEN chain = 'bitcoin' THEN CASE
            WHEN kind NOT IN ('block', 'txids', 'tx') THEN NULL
            WHEN json_type(payload) IS DISTINCT FROM if(kind = 'txids', 'ARRAY', 'OBJECT') THEN 'bad_shape'
            WHEN kind = 'block' AND (complete IS NULL OR position IS NULL) THEN 'missing_field'
            WHEN kind = 'tx' AND list_count(payload ->> ['txid', 'size', 'weight', 'vin', 'vout']) < 5
                THEN 'missing_field' END
        WHEN kind != 'block' THEN NULL
        WHEN len(json_keys(payload)) = 0 THEN 'bad_shape'
        WHEN chain = 'solana' THEN CASE
            WHEN position IS NULL THEN 'missing_field'
            WHEN coalesce(list_count(payload ->> '$.transactions[*].meta'), 0)
                < json_array_length(payload, '$.transactions') THEN 'bad_transaction' END
        WHEN list_count(payload ->> [
            'hash', 'parentHash', 'miner', 'transactions', 'number', 'timestamp', 'difficulty', 'size', 'gasLimit',
            'gasUsed'
        ]) < 10 THEN 'missing_field'
        WHEN sound IS NULL THEN 'bad_quantity'
        WHEN NOT sound THEN 'bad_transaction'
    END AS reason,
    body
FROM responses
WHERE reason IS NOT NULL
