SELECT table_name, row_no, (row_no + 9) // 10 AS page, record_id,
    if(length(record_id) > 20, left(record_id, 12) || '...' || right(record_id, 8), coalesce(record_id, ''))
        AS short_id,
    position, timestamp
FROM (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY timestamp DESC, position, record_id)::INT AS row_no
    FROM (
        SELECT chain, chain || '_blocks' AS table_name, block_hash AS record_id, position, timestamp FROM {{all_blocks}}
        UNION ALL SELECT chain, chain || '_transactions', tx_id, position, timestamp FROM {{all_transactions}}
    )
    WHERE chain != 'ethereum'
)
WHERE row_no <= 550
