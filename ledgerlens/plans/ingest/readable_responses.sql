-- Every response once. doc is its body where that is valid JSON.
SELECT DISTINCT
    * EXCLUDE (source),
    CASE WHEN json_valid(body) THEN body END AS doc,
    date_trunc('second', fetched_at) AS collected_at
FROM (
    SELECT 'bitcoin' AS chain, * FROM bitcoin_responses
    UNION ALL SELECT 'solana', * FROM solana_responses
    UNION ALL SELECT 'ethereum', * FROM ethereum_responses
)
