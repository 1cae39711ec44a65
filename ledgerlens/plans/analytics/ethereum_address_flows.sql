WITH transfers AS (
    SELECT DISTINCT lower(tx_hash), lower(from_address) AS sender, lower(to_address) AS recipient, value,
        if(regexp_full_match(value, '[0-9]+'), value, '0')::BIGNUM AS wei
    FROM ethereum_transactions
),
totals AS (
    SELECT address, count(sent) AS sent_count, count(received) AS received_count,
        coalesce(sum(sent), 0::BIGNUM) AS all_sent, coalesce(sum(received), 0::BIGNUM) AS all_received
    FROM (
        SELECT sender AS address, wei AS sent FROM transfers
        UNION ALL BY NAME SELECT recipient AS address, wei AS received FROM transfers
    )
    WHERE address != ''
    GROUP BY address
)
SELECT address, sent_count, received_count, all_sent::VARCHAR AS sent_wei, all_received::VARCHAR AS received_wei,
    if(sent_wei = received_wei, '0', (all_received - all_sent)::VARCHAR) AS net_wei
FROM totals
