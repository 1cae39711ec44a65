-- Successful Bitcoin block responses that have every required field.
SELECT *
FROM {{readable_responses}}
WHERE chain = 'bitcoin' AND kind = 'block' AND error IS NULL AND http_status < 400
    AND 9 = list_count(json_extract_string(doc, [
        '$.id', '$.timestamp', '$.previousblockhash', '$.merkle_root', '$.difficulty', '$.nonce', '$.size', '$.weight',
        '$.tx_count'
    ]))
