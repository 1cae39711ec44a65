SELECT chain, cycle_id, try_cast(CASE chain
    WHEN 'bitcoin' THEN regexp_extract(body, '^[[:space:]]*([0-9]+)[[:space:]]*$', 1)
    WHEN 'solana' THEN regexp_extract(json_extract(doc, '$.result'), '^-?[0-9]+$')
    ELSE regexp_extract(doc ->> '$.result', '^0x[0-9a-fA-F]+$')
END AS BIGINT) AS tip
FROM {{readable_responses}}
WHERE kind = 'tip' AND error IS NULL AND http_status < 400
