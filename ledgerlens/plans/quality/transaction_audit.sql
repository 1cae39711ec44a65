SELECT split_part(table_name, '_', 1) AS chain, if(versions > 1, 'conflicting', 'copied') AS finding,
    count(*) AS cases, sum(copies)::BIGINT AS transactions
FROM {{duplicate_records}}
WHERE table_name LIKE '%_transactions'
GROUP BY ALL
UNION ALL
SELECT chain, status, count(*), sum(stored)::BIGINT FROM {{reconcile_transaction_counts}} GROUP BY ALL
