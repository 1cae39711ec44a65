-- Ethereum block responses that decode, and whether all their transactions do.
WITH answered AS (
    SELECT response_id, cycle_id, collected_at, json_extract(doc, '$.result') AS block,
        json_extract(doc, '$.result.transactions[*]') AS transactions
    FROM {{readable_responses}}
    WHERE chain = 'ethereum' AND kind = 'block' AND error IS NULL AND (doc ->> '$.error') IS NULL
)
SELECT response_id, cycle_id, collected_at, block, transactions,
    try_cast(block ->> '$.number' AS BIGINT) AS number,
    to_timestamp(try_cast(block ->> '$.timestamp' AS BIGINT)) AS timestamp,
    len(transactions) = len(list_filter(transactions, lambda tx:
        3 = list_count(json_extract_string(tx, ['$.hash', '$.blockHash', '$.from']))
        AND 4 = len(list_filter(
            json_extract_string(tx, ['$.blockNumber', '$.gas', '$.nonce', '$.transactionIndex']),
            lambda field: regexp_full_match(field, '0x0*[0-7]?[0-9a-fA-F]{1,15}')))
        AND 2 = len(list_filter(
            json_extract_string(tx, ['$.value', '$.gasPrice']),
            lambda field: regexp_full_match(field, '0x[0-9a-fA-F]+')))
    )) AS sound
FROM answered
WHERE 4 = list_count(json_extract_string(block, ['$.hash', '$.parentHash', '$.miner', '$.transactions']))
    AND 6 = len(list_filter(
        json_extract_string(block, ['$.number', '$.timestamp', '$.difficulty', '$.size', '$.gasLimit', '$.gasUsed']),
        lambda field: regexp_full_match(field, '0x0*[0-7]?[0-9a-fA-F]{1,15}')))
    AND regexp_full_match(coalesce(block ->> '$.totalDifficulty', '0x0'), '0x[0-9a-fA-F]+')
